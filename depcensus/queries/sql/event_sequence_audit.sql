SELECT package, dependency, event_no, event, event_time, previous_event,
  CASE
    WHEN event NOT IN ('new', 'updated', 'removed') THEN 'unknown_word'
    WHEN previous_event <> 'removed' THEN CASE WHEN event = 'new' THEN 'new_while_held' END
    WHEN event = 'updated' THEN 'updated_while_absent'
    WHEN event = 'removed' THEN 'removed_while_absent'
  END AS problem
FROM usable_events
WHERE problem IS NOT NULL
