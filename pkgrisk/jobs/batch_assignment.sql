WITH p AS (SELECT DISTINCT repository, regexp_replace(package, '^\s+|\s+$', '', 'g') AS package FROM assessment_runs WHERE run_date = DATE '2025-08-12'),
n AS (SELECT repository, count(*) AS n FROM p GROUP BY 1),
pos AS (SELECT repository, package, row_number() OVER (PARTITION BY repository ORDER BY encode(package)) AS position FROM p)
SELECT pos.repository, pos.package, pos.position::BIGINT AS position,
       CAST(floor((pos.position - 1) / ceil(n.n / 8.0)) + 1 AS INTEGER) AS batch
FROM pos JOIN n USING (repository)
