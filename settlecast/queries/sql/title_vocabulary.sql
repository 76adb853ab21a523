WITH kept AS (
    SELECT term, count(*) AS term_count, count(DISTINCT ticker) AS doc_count
    FROM title_terms
    WHERE split = 'train'
    GROUP BY term
    ORDER BY term_count DESC, term
    LIMIT 1000
)
SELECT
    term,
    (row_number() OVER (ORDER BY term) - 1)::INT AS term_idx,
    term_count,
    doc_count,
    ln((1 + (SELECT count(*) FROM time_split WHERE split = 'train')) / (1 + doc_count)) + 1
        AS idf
FROM kept
