WITH judged AS (
  SELECT today.package_id, today.usage_date, today.usage_count,
    median(earlier.usage_count::DOUBLE) AS baseline
  FROM stored_usage today JOIN stored_usage earlier USING (package_id)
  WHERE earlier.usage_date BETWEEN today.usage_date - 7 AND today.usage_date - 1
  GROUP BY ALL
  HAVING count(earlier.usage_count) >= 4
)
SELECT *, CASE WHEN usage_count > baseline THEN 'up' ELSE 'down' END AS direction
FROM judged
WHERE abs(usage_count - baseline) >= 10 AND abs(usage_count - baseline) > abs(baseline) / 2
