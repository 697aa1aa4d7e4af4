WITH moments AS (
  SELECT epoch(DATE '2016-06-30')::BIGINT AS now, now - 365 * 86400 AS cutoff
), changes AS (
  SELECT src_key AS library, max(event_time) AS last_change
  FROM usable_events, moments
  WHERE event_time <= now
  GROUP BY ALL
), adoptions AS (
  SELECT src_key, dst_key, min(valid_from) AS adopted FROM graph_edges GROUP BY ALL
)
SELECT library, dst_label AS label, last_change, ((now - last_change) // 86400)::INT AS idle_days,
  count(*) AS dependents, count(*) FILTER (adopted >= cutoff) AS new_dependents
FROM dependency_links
JOIN adoptions USING (src_key, dst_key)
JOIN changes ON library = dst_key
JOIN moments ON last_change < cutoff
GROUP BY ALL
