-- The intervals with the vertices at their ends.
SELECT package, dependency, event_time AS valid_from, next_time AS valid_to, version, src_key, dst_key
FROM usable_events
WHERE event <> 'removed' AND next_time IS DISTINCT FROM event_time
