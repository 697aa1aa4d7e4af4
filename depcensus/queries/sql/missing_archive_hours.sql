WITH hours AS (
  SELECT unnest(generate_series(min(filed_hour), max(filed_hour), INTERVAL 1 HOUR)) AS hour_start
  FROM archive_lines
  EXCEPT
  SELECT filed_hour FROM archive_lines
), named AS (
  SELECT hour_start, strftime(hour_start, '%Y-%m-%d-%-H.json.gz') AS file_name FROM hours
)
SELECT *, 'http://archive.example/' || file_name AS url,
  (SELECT count(*) FROM activity_events a WHERE a.file_name = named.file_name || '.tmp')
    AS partial_lines
FROM named
