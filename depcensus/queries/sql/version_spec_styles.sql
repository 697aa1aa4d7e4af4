WITH counts AS (
  SELECT year(happened_at)::INT AS event_year,
    CASE
      WHEN spec IS NULL THEN 'missing'
      WHEN spec IN ('', '*', 'latest') THEN 'any'
      WHEN contains(spec, '/') OR contains(spec, ':') THEN 'location'
      WHEN contains(spec, '||') OR contains(spec, ' - ') THEN 'compound'
      WHEN spec[1] = '^' THEN 'caret'
      WHEN spec[1] = '~' THEN 'tilde'
      WHEN spec[1] IN ('<', '>') THEN 'comparison'
      WHEN regexp_full_match(spec, '(?s)[=v]?\d+\.\d+\.\d+([-+].*)?') THEN 'pinned'
      WHEN regexp_full_match(spec, '\d+(\.\d+)?(\.[xX*]){0,2}') THEN 'wildcard'
      ELSE 'other'
    END AS style,
    count(*) AS event_count
  FROM (SELECT happened_at, trim(version, ' ') AS spec FROM usable_events WHERE event <> 'removed')
  GROUP BY ALL
)
SELECT *, event_count / sum(event_count) OVER (PARTITION BY event_year) AS share FROM counts
