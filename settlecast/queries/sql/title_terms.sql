SELECT ticker, split, unnest(regexp_extract_all(lower(title), '[\p{L}\p{N}_]{2,}')) AS term
FROM time_split
