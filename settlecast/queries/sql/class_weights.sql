WITH members AS (
    SELECT 'tabular' AS dataset, label FROM time_split WHERE split = 'train'
    UNION ALL
    SELECT 'sequence', label FROM trajectory_sides WHERE sequence_split = 'train'
),
sizes AS (
    SELECT dataset, count(*) AS size, count(*) FILTER (label = 0) AS n_no FROM members GROUP BY ALL
)
SELECT
    dataset,
    label,
    count(*) AS n_markets,
    size / (2 * count(*)) AS balanced_weight,
    if(label = 1, n_no / count(*), 1) AS positive_weight
FROM members JOIN sizes USING (dataset)
GROUP BY dataset, label, size, n_no
