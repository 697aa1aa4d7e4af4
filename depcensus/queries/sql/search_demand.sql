WITH packages AS (
  SELECT DISTINCT package_id FROM stored_usage
)
SELECT id, count(DISTINCT search_id) AS searches, coalesce(bool_or(package_id = id), false) AS known,
  CASE WHEN NOT known THEN min(package_id) END AS suggestion
FROM search_pieces
LEFT JOIN packages ON translate(lower(package_id), ' -', '') = translate(lower(id), ' -', '')
WHERE id <> ''
GROUP BY id
