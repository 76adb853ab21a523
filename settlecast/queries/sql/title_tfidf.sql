WITH counted AS (
    SELECT ticker, split, term, term_idx, idf, count(*)::INT AS tf
    FROM title_terms JOIN title_vocabulary USING (term)
    GROUP BY ALL
)
SELECT
    ticker, split, term, term_idx, tf,
    tf * idf / sqrt(sum((tf * idf) ** 2) OVER (PARTITION BY ticker)) AS weight
FROM counted
