WITH ev AS (SELECT DISTINCT * FROM issues),
issue AS (
  SELECT issue_id, any_value(repository) AS repository, any_value(regexp_replace(package, '^\s+|\s+$', '', 'g')) AS package,
         min(opened_at) AS opened_at,
         lower(regexp_replace(first(state ORDER BY updated_at DESC, event_id DESC) FILTER (WHERE state IS NOT NULL AND CAST(updated_at AT TIME ZONE 'UTC' AS DATE) <= DATE '2025-08-12'), '^\s+|\s+$', '', 'g')) AS state
  FROM ev WHERE CAST(opened_at AT TIME ZONE 'UTC' AS DATE) <= DATE '2025-08-12'
  GROUP BY issue_id),
i AS (SELECT *, coalesce(state, 'open') <> 'closed' AS is_open FROM issue)
SELECT repository, package, count(*)::BIGINT AS issues, count(*) FILTER (WHERE is_open)::BIGINT AS open_issues,
       CAST(DATE '2025-08-12' - min(CAST(opened_at AT TIME ZONE 'UTC' AS DATE)) FILTER (WHERE is_open) AS INTEGER) AS oldest_open_days
FROM i GROUP BY 1, 2
