SELECT
    ticker, step_idx, split, label, price_norm,
    (log_volume - center) / spread AS volume_z,
    static[1] AS duration_z,
    static[2] AS category_z
FROM sequence_steps
JOIN static_features USING (ticker, split)
JOIN volume_scales ON kept_steps = 100 AND step_idx < kept_steps
WHERE step_idx < 70
