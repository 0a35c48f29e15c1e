-- with: null_profile, sparse_columns
SELECT p.column_name, p.rows - p.nulls AS non_null, p.rows - p.nulls > 100 AS eligible
FROM null_profile p JOIN sparse_columns s ON s.column_name = p.column_name
WHERE NOT s.dropped
