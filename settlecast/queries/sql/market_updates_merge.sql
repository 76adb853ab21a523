SELECT
    * EXCLUDE (update_id, fetched_at),
    update_id,
    fetched_at,
    if(ticker IN (SELECT ticker FROM markets), 'replaced', 'inserted') AS action
FROM newest_polls
UNION ALL BY NAME
SELECT *, 'kept' AS action
FROM markets
WHERE ticker NOT IN (SELECT ticker FROM newest_polls)
