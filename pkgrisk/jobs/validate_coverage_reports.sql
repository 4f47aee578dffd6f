WITH r AS (SELECT *, regexp_replace(package, '^\s+|\s+$', '', 'g') AS tpackage,
  fraction IS NOT NULL AND NOT isnan(fraction) AND fraction >= 0 AND fraction <= 1 AS valid FROM coverage_reports),
v AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY repository, tpackage ORDER BY reported_at DESC, report_id DESC) AS rn
      FROM r WHERE valid) WHERE rn = 1),
c AS (SELECT repository, tpackage, count(*) FILTER (WHERE valid) AS valid_reports, count(*) FILTER (WHERE NOT valid) AS invalid_reports
      FROM r GROUP BY 1, 2)
SELECT v.repository, v.tpackage AS package, v.report_id, v.version, v.reported_at, v.fraction,
       c.valid_reports::BIGINT AS valid_reports, c.invalid_reports::BIGINT AS invalid_reports
FROM v JOIN c USING (repository, tpackage)
