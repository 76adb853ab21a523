WITH named AS (
    SELECT
        ticker,
        coalesce(nullif(regexp_extract(event_ticker, '^[A-Z0-9]+'), ''), 'independent')
            AS event_prefix
    FROM markets
)
SELECT ticker, event_prefix, coalesce(group_label, 'Other') AS category, topic, subtopic
FROM named LEFT JOIN category_patterns ON contains(event_prefix, prefix)
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY priority) = 1
