WITH universe AS (SELECT DISTINCT repository, regexp_replace(package, '^\s+|\s+$', '', 'g') AS package FROM package_index),
agg AS (SELECT repository, regexp_replace(package, '^\s+|\s+$', '', 'g') AS package, max(day) AS last_day FROM downloads WHERE day <= DATE '2025-08-12' GROUP BY 1, 2)
SELECT u.repository, u.package, CAST((DATE '2025-08-12' - a.last_day) AS INTEGER) AS value,
       CASE WHEN a.last_day IS NULL THEN 'na' ELSE 'ok' END AS status
FROM universe u LEFT JOIN agg a USING (repository, package)
