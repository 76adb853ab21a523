SELECT tensor, place // n_cols + 1 AS row_no, place % n_cols + 1 AS col_no, cell
FROM (
    SELECT tensor, n_cols, unnest(range(len(cells))) AS place, unnest(cells) AS cell
    FROM model_weights
)
