WITH swaps AS (
  SELECT dropped.dst_key AS from_library, added.dst_key AS to_library,
    count(DISTINCT src_key) AS package_count,
    min(event_time) AS first_time, max(event_time) AS last_time
  FROM usable_events dropped JOIN usable_events added USING (src_key, event_time, commit_id)
  WHERE dropped.event = 'removed' AND added.event = 'new' AND dropped.dst_key <> added.dst_key
  GROUP BY ALL
)
SELECT s.from_library, s.to_library, s.package_count,
  coalesce(back.package_count, 0) AS reverse_count, s.first_time, s.last_time
FROM swaps s
LEFT JOIN swaps back ON back.from_library = s.to_library AND back.to_library = s.from_library
WHERE s.package_count >= 2
