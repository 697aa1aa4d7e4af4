WITH changes AS (
  SELECT package_id, earlier.usage_count AS count_before, latest.usage_count AS count_now,
    (count_now::BIGINT - count_before) / count_before AS growth
  FROM stored_usage latest JOIN stored_usage earlier USING (package_id)
  WHERE latest.usage_date = (SELECT max(usage_date) FROM stored_usage)
    AND earlier.usage_date = latest.usage_date - 28
    AND count_before >= 10 AND count_now <> count_before
)
SELECT CASE WHEN growth > 0 THEN 'rising' ELSE 'falling' END AS direction,
  (row_number() OVER (PARTITION BY growth > 0 ORDER BY abs(growth) DESC, package_id))::INT AS place,
  *
FROM changes
QUALIFY place <= 50
