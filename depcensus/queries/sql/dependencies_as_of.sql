WITH days AS (
  SELECT unnest(['2013-01-01', '2014-01-01', '2015-01-01', '2016-01-01', '2016-06-30'])::DATE AS as_of
), current_files AS (
  SELECT as_of, repo, arg_max(file_name, snapshot_no) AS file_name
  FROM numbered_snapshots JOIN days ON commit_time <= epoch(as_of)
  WHERE status IN ('ok', 'deleted')
  GROUP BY ALL
)
SELECT as_of, repo, dependency, version, section, commit_time, commit_id
FROM current_files JOIN declared_dependencies USING (repo, file_name)
WHERE effective
