WITH ev AS (SELECT DISTINCT * FROM issues)
SELECT issue_id, any_value(regexp_replace(package, '^\s+|\s+$', '', 'g')) AS package,
  lower(regexp_replace(first(state ORDER BY updated_at DESC, event_id DESC) FILTER (WHERE state IS NOT NULL), '^\s+|\s+$', '', 'g')) AS state,
  max(updated_at) AS last_update, count(DISTINCT event_id)::BIGINT AS events
FROM ev GROUP BY issue_id
