WITH months AS (
  SELECT dst_key AS library, date_trunc('month', happened_at)::DATE AS month_start,
    count(*) FILTER (event NOT IN ('updated', 'removed')) AS added_count,
    count(*) FILTER (event = 'updated') AS updated_count,
    count(*) FILTER (event = 'removed') AS removed_count,
    count(DISTINCT src_key) AS package_count
  FROM usable_events
  GROUP BY ALL
)
SELECT *,
  (sum(added_count - removed_count) OVER (PARTITION BY library ORDER BY month_start))::BIGINT
    AS net_total
FROM months
