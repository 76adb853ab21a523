SELECT
    kept_steps,
    avg(log_volume) AS center,
    if(min(log_volume) = max(log_volume), 1, stddev_pop(log_volume)) AS spread
FROM unnest([50, 90, 100]) AS lengths (kept_steps)
LEFT JOIN sequence_steps ON split = 'train' AND step_idx < kept_steps
GROUP BY kept_steps
