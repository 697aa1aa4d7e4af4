SELECT usage_date, count(*) AS package_count, count(*) - count(usage_count) AS null_counts,
  coalesce(sum(usage_count), 0)::BIGINT AS total_usage, sum(strlen(package_id))::BIGINT AS id_bytes
FROM stored_usage
GROUP BY usage_date
