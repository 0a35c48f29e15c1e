-- with: null_profile
SELECT column_name, CASE WHEN rows > 0 THEN nulls / rows END AS null_fraction,
  coalesce(CASE WHEN rows > 0 THEN nulls / rows > 0.5 END, false) AS dropped
FROM null_profile
