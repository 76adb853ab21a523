WITH sequences AS (
    SELECT ticker, list([price_norm, (log_volume - center) / spread] ORDER BY step_idx) AS seq
    FROM sequence_steps JOIN volume_scales ON kept_steps = 90 AND step_idx < kept_steps
    GROUP BY ticker
)
SELECT ticker, split, label, flatten(seq) || static AS features
FROM static_features JOIN sequences USING (ticker)
