-- Every range that is one version with at most one operator, with its three numbers.
SELECT DISTINCT version, regexp_extract_all(version, '\d+')::INT[] AS triple
FROM usable_events
WHERE regexp_full_match(trim(version, ' '), '[\^~=v]?\d{1,9}\.\d{1,9}\.\d{1,9}')
