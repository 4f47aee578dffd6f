WITH dl AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY download_id) AS rn FROM downloads) WHERE rn = 1),
w AS (SELECT repository, regexp_replace(package, '^\s+|\s+$', '', 'g') AS package, day, count FROM dl WHERE day <= DATE '2025-08-12' AND day > DATE '2025-08-12' - 365)
SELECT repository, package, CAST(DATE '2025-08-12' - 364 AS DATE) AS start_date, DATE '2025-08-12' AS end_date,
       coalesce(sum(count), 0)::BIGINT AS downloads, count(DISTINCT day)::BIGINT AS active_days
FROM w GROUP BY 1, 2
