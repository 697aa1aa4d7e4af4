SELECT dst_key AS library,
  CASE
    WHEN earlier.triple IS NULL OR later.triple IS NULL THEN 'unclear'
    WHEN later.triple = earlier.triple THEN 'same'
    WHEN later.triple < earlier.triple THEN 'downgrade'
    WHEN later.triple[1] > earlier.triple[1] THEN 'major'
    WHEN later.triple[2] > earlier.triple[2] THEN 'minor'
    ELSE 'patch'
  END AS kind,
  count(*) AS change_count, count(DISTINCT src_key) AS package_count
FROM usable_events e
LEFT JOIN plain_versions earlier ON earlier.version = e.previous_version
LEFT JOIN plain_versions later ON later.version = e.version
WHERE event = 'updated' AND previous_event <> 'removed'
GROUP BY ALL
