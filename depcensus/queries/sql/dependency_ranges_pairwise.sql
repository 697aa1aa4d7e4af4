WITH entries AS (
  SELECT package, dependency,
    [e FOR e IN usage IF e.event IS NOT NULL AND regexp_full_match(e.time, '[0-9]{1,10}')] AS items
  FROM dependency_entries
  WHERE package IS NOT NULL AND dependency IS NOT NULL
), pairs AS (
  SELECT package, dependency, pair_no,
    items[pair_no + 1] AS earlier, items[least(pair_no + 2, len(items))] AS later,
    earlier['time']::BIGINT AS t1, later['time']::BIGINT AS t2,
    CASE WHEN t1 < t2 THEN [t1, t2] ELSE [0, 0] END AS closed
  FROM (SELECT *, unnest(range(greatest(len(items) - 1, 1))) AS pair_no FROM entries)
  WHERE len(items) > 0
), ranged AS (
  SELECT *, CASE
    WHEN earlier.event IN ('new', 'updated') AND later.event = 'updated' THEN [closed, [t2, NULL]]
    WHEN earlier.event IN ('new', 'updated') AND later.event = 'removed' THEN [closed]
    WHEN earlier.event = 'removed' AND later.event = 'removed' THEN [[t2, NULL]]
    ELSE [[t1, NULL]] END AS ranges
  FROM pairs
)
SELECT package, dependency, pair_no::INT AS pair_no, range_no::INT AS range_no,
  bounds[1] AS valid_from, bounds[2] AS valid_to
FROM (SELECT *, unnest(ranges) AS bounds, unnest(range(len(ranges))) AS range_no FROM ranged)
