WITH universe AS (SELECT DISTINCT repository, regexp_replace(package, '^\s+|\s+$', '', 'g') AS package FROM package_index),
latest AS (
  SELECT repository, package, fraction FROM (
    SELECT repository, regexp_replace(package, '^\s+|\s+$', '', 'g') AS package, fraction,
           row_number() OVER (PARTITION BY repository, regexp_replace(package, '^\s+|\s+$', '', 'g') ORDER BY reported_at DESC, report_id DESC) AS rn
    FROM coverage_reports WHERE CAST(reported_at AT TIME ZONE 'UTC' AS DATE) <= DATE '2025-08-12') WHERE rn = 1),
j AS (
  SELECT u.repository, u.package, l.fraction,
         CASE WHEN l.package IS NULL THEN 'na'
              WHEN l.fraction IS NULL OR isnan(l.fraction) OR l.fraction < 0 OR l.fraction > 1 THEN 'error'
              ELSE 'ok' END AS status
  FROM universe u LEFT JOIN latest l USING (repository, package))
SELECT repository, package, CASE WHEN status = 'ok' THEN fraction END AS value, status FROM j
