WITH dl AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY download_id) AS rn FROM downloads) WHERE rn = 1),
t AS (SELECT repository, regexp_replace(package, '^\s+|\s+$', '', 'g') AS package, coalesce(sum(count), 0) AS total FROM dl
      WHERE day <= DATE '2025-08-12' AND day > DATE '2025-08-12' - 365 GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY repository ORDER BY total DESC, encode(package)) AS rank FROM t)
SELECT repository, CAST(rank AS INTEGER) AS rank, package, total::BIGINT AS total FROM r WHERE rank <= 10
