SELECT race_id, unnest(['results', 'overview', 'form']) AS page_kind, meeting_id, day,
       'https://racing.example/' || unnest(['results', 'form-guide', 'form-guide']) || '/gallops/'
           || meeting_slug || '/' || race_slug || unnest(['', '/overview', '/full-form']) AS url
FROM listed_races
