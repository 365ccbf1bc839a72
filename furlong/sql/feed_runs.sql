SELECT feed_date, landed_at, attempt, coalesce(failure, if(has_null, 'null_object', 'loaded')) AS outcome,
       CASE WHEN failure = 'group_missing' THEN [g ->> 'group' FOR g IN groups] END AS groups_seen,
       CASE WHEN failure = 'api_errors'
            THEN [coalesce(e ->> 'message', e ->> '$') FOR e IN json_extract(document, '$.errors[*]')] END AS errors,
       if(outcome = 'loaded', meetings, []) AS meetings, if(outcome = 'loaded', events, []) AS events
FROM feed_responses
WHERE attempt BETWEEN 1 AND 5
QUALIFY row_number() OVER (
    PARTITION BY feed_date, landed_at ORDER BY failure IS NOT NULL, if(failure IS NULL, attempt, -attempt)
) = 1
