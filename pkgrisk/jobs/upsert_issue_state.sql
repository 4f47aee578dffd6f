WITH ev AS (SELECT DISTINCT * FROM issues),
agg AS (
  SELECT issue_id, any_value(repository) AS repository, any_value(regexp_replace(package, '^\s+|\s+$', '', 'g')) AS package, min(opened_at) AS opened_at,
    lower(regexp_replace(first(state ORDER BY updated_at DESC, event_id DESC) FILTER (WHERE state IS NOT NULL), '^\s+|\s+$', '', 'g')) AS state,
    first(updated_at ORDER BY updated_at DESC, event_id DESC) FILTER (WHERE state IS NOT NULL) AS cur_at,
    max(updated_at) AS last_update, count(DISTINCT event_id)::BIGINT AS events
  FROM ev GROUP BY issue_id)
SELECT issue_id, repository, package, opened_at, state, CASE WHEN state = 'closed' THEN cur_at END AS closed_at,
       last_update, events FROM agg
