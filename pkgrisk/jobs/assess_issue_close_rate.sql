WITH universe AS (SELECT DISTINCT repository, regexp_replace(package, '^\s+|\s+$', '', 'g') AS package FROM package_index), 
ev AS (SELECT DISTINCT * FROM issues),
issue AS (
  SELECT issue_id, any_value(repository) AS repository, any_value(regexp_replace(package, '^\s+|\s+$', '', 'g')) AS package,
         min(opened_at) AS opened_at,
         lower(regexp_replace(first(state ORDER BY updated_at DESC, event_id DESC) FILTER (WHERE state IS NOT NULL AND CAST(updated_at AT TIME ZONE 'UTC' AS DATE) <= DATE '2025-08-12'), '^\s+|\s+$', '', 'g')) AS state
  FROM ev WHERE CAST(opened_at AT TIME ZONE 'UTC' AS DATE) <= DATE '2025-08-12'
  GROUP BY issue_id),
agg AS (SELECT repository, package, count(*) AS issues, count(*) FILTER (WHERE state = 'closed') AS closed
        FROM issue GROUP BY 1, 2)
SELECT u.repository, u.package, CAST(a.closed AS DOUBLE) / a.issues AS value,
       CASE WHEN a.issues IS NULL THEN 'na' ELSE 'ok' END AS status,
       coalesce(a.issues, 0)::BIGINT AS issues
FROM universe u LEFT JOIN agg a USING (repository, package)
