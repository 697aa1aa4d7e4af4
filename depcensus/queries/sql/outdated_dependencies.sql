WITH releases AS (
  SELECT dst_key, max(triple) AS top
  FROM graph_edges JOIN plain_versions USING (version)
  WHERE valid_from <= epoch(DATE '2016-06-30')
  GROUP BY dst_key
)
SELECT package, dependency, version, array_to_string(top, '.') AS newest,
  CASE WHEN triple[1] <> top[1] THEN 'major' WHEN triple[2] <> top[2] THEN 'minor' ELSE 'patch' END
    AS behind
FROM current_edges JOIN plain_versions USING (version) JOIN releases USING (dst_key)
WHERE triple <> top
  AND NOT (contains(version, '~') AND triple[:2] = top[:2])
  AND NOT (contains(version, '^') AND triple[1] > 0 AND triple[1] = top[1])
  AND NOT (contains(version, '^') AND triple[2] > 0 AND triple[:2] = top[:2])
