-- The lines of complete archive files, with the start of the hour in the file's name.
SELECT *, try_strptime(file_name, '%Y-%m-%d-%H.json.gz') AS filed_hour
FROM activity_events
WHERE regexp_full_match(file_name, '\d{4}-\d\d-\d\d-(\d|1\d|2[0-3])\.json\.gz')
  AND filed_hour IS NOT NULL
