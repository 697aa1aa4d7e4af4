-- The distinct usable events with their neighbours in their history.
WITH listed AS (
  SELECT package, dependency, unnest(usage) AS item
  FROM dependency_entries
  WHERE package IS NOT NULL AND dependency IS NOT NULL
), usable AS (
  SELECT DISTINCT package, dependency, item.version AS version, item.event AS event,
    item.time::BIGINT AS event_time, item.commit AS commit_id
  FROM listed
  WHERE item.event IS NOT NULL AND regexp_full_match(item.time, '[0-9]{1,10}')
)
SELECT *,
  translate(lower(package), ' -', '') AS src_key,
  translate(lower(dependency), ' -', '') AS dst_key,
  make_timestamp(event_time * 1000000) AS happened_at,
  row_number() OVER history - 1 AS event_no,
  lag(event) OVER history AS previous_event,
  lag(version) OVER history AS previous_version,
  lead(event_time) OVER history AS next_time
FROM usable
WINDOW history AS (PARTITION BY package, dependency
  ORDER BY event_time, commit_id NULLS FIRST, event, version NULLS FIRST)
