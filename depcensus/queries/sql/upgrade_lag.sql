WITH arrivals AS (
  SELECT dst_key AS library, triple[1] AS major, triple[2] AS minor, src_key,
    min(event_time) AS arrival
  FROM usable_events JOIN plain_versions USING (version)
  WHERE event <> 'removed'
  GROUP BY ALL
), release_lines AS (
  SELECT library, major, minor, list(arrival ORDER BY arrival) AS times, count(*) AS n
  FROM arrivals
  GROUP BY ALL
)
SELECT library, major, minor, times[1] AS first_seen, n AS package_count,
  times[(n + 1) // 2] - times[1] AS median_lag, times[(9 * n + 9) // 10] - times[1] AS p90_lag
FROM release_lines
WHERE n >= 2
