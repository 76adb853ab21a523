SELECT ticker, split, label, list((value - center) / spread ORDER BY feature DESC) AS static
FROM static_inputs JOIN static_scales USING (feature)
GROUP BY ALL
