SELECT line_id, stage, unit, feed_date, meeting_slug, race_slug, tries, message FROM logged_failures
