SELECT 'tabular_scaler' AS transformer, feature AS item, center, spread, NULL::INT AS code
FROM tabular_scales
UNION ALL
SELECT 'volume_scaler', 'log_volume', center, spread, NULL FROM volume_scales WHERE kept_steps = 50
UNION ALL
SELECT 'static_scaler', feature, center, spread, NULL FROM static_scales
UNION ALL
SELECT 'tabular_encoder', category, NULL, NULL, code FROM tabular_codes
UNION ALL
SELECT 'sequence_encoder', category, NULL, NULL, code FROM sequence_codes
