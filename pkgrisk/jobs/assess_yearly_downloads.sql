WITH universe AS (SELECT DISTINCT repository, regexp_replace(package, '^\s+|\s+$', '', 'g') AS package FROM package_index), dl AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY download_id) AS rn FROM downloads) WHERE rn = 1),
agg AS (
  SELECT repository, regexp_replace(package, '^\s+|\s+$', '', 'g') AS package, sum(count) AS total FROM dl
  WHERE day <= DATE '2025-08-12' AND DATE '2025-08-12' - day < 365 GROUP BY 1, 2)
SELECT u.repository, u.package, coalesce(a.total, 0)::BIGINT AS value, 'ok' AS status
FROM universe u LEFT JOIN agg a USING (repository, package)
