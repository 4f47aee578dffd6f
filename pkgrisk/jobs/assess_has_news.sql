WITH universe AS (SELECT DISTINCT repository, regexp_replace(package, '^\s+|\s+$', '', 'g') AS package FROM package_index),
notes AS (
  SELECT repository, regexp_replace(package, '^\s+|\s+$', '', 'g') AS package, fetch_error, body FROM release_notes
  WHERE published_at IS NOT NULL AND CAST(published_at AT TIME ZONE 'UTC' AS DATE) <= DATE '2025-08-12'),
agg AS (
  SELECT repository, package, count(*) AS notes,
         count(*) FILTER (WHERE fetch_error IS NULL) AS fetched,
         bool_or(fetch_error IS NULL AND length(body) >= 500) AS long_note
  FROM notes GROUP BY 1, 2)
SELECT u.repository, u.package,
       CASE WHEN a.notes IS NOT NULL AND a.fetched > 0 THEN coalesce(a.long_note, false) END AS value,
       CASE WHEN a.notes IS NULL THEN 'na' WHEN a.fetched = 0 THEN 'error' ELSE 'ok' END AS status,
       coalesce(a.notes, 0)::BIGINT AS notes
FROM universe u LEFT JOIN agg a USING (repository, package)
