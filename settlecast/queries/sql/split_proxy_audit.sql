SELECT
    true_split, prefix_split, sequence_split,
    count(*) AS n_markets,
    count(*) FILTER (label = 1) AS n_yes
FROM trajectory_sides
GROUP BY ALL
