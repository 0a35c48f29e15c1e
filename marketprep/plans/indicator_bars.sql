SELECT
  CAST(try_strptime(substr(q."Date", 1, 10), '%Y-%m-%d') AS DATE) AS date,
  CASE WHEN isfinite(q."Open") THEN q."Open" END AS open,
  CASE WHEN isfinite(q."High") THEN q."High" END AS high,
  CASE WHEN isfinite(q."Low") THEN q."Low" END AS low,
  CASE WHEN isfinite(q."Close") THEN q."Close" END AS close,
  q."Volume" AS volume,
  s.label AS indicator,
  q.ticker AS ticker
FROM raw_quotes q JOIN symbols s ON q.ticker = s.ticker AND s.kind = 'indicator'
WHERE regexp_matches(q."Date", '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND try_strptime(substr(q."Date", 1, 10), '%Y-%m-%d') >= DATE '2018-01-01'
  AND try_strptime(substr(q."Date", 1, 10), '%Y-%m-%d') < DATE '2027-01-01'
