WITH dated AS (
  SELECT DISTINCT repo, sha, epoch_ms(try_cast(committer.date AS TIMESTAMPTZ)) AS commit_millis,
    'package_' || commit_millis || '_' || sha || '.json' AS file_name
  FROM commit_listings
  WHERE regexp_full_match(committer.date, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(Z|[+-]\d\d:\d\d)')
)
SELECT repo, file_name, sha, commit_millis, repo || '/' || file_name AS landing_path
FROM dated ANTI JOIN snapshot_files USING (repo, file_name)
WHERE commit_millis IS NOT NULL
