WITH dated AS (
  SELECT *, date_trunc('quarter',
    make_timestamp(min(valid_from) OVER (PARTITION BY src_key, dst_key) * 1000000))::DATE AS cohort
  FROM graph_edges
), checks AS (
  SELECT *, epoch(cohort + to_months(3 * quarters_later)) AS midnight
  FROM (
    SELECT *, unnest(generate_series(1, date_diff('quarter', cohort, DATE '2016-07-01')))::INT
      AS quarters_later
    FROM dated
  )
)
SELECT cohort, quarters_later, count(DISTINCT (src_key, dst_key)) AS adoptions,
  count(DISTINCT (src_key, dst_key))
    FILTER (valid_from <= midnight AND (valid_to IS NULL OR midnight < valid_to)) AS retained,
  retained / adoptions AS retention
FROM checks
GROUP BY cohort, quarters_later
