WITH p AS (SELECT DISTINCT repository, run_date, regexp_replace(package, '^\s+|\s+$', '', 'g') AS package FROM assessment_runs),
runs AS (SELECT repository, run_date, lag(run_date) OVER (PARTITION BY repository ORDER BY run_date) AS prev_run
         FROM (SELECT DISTINCT repository, run_date FROM assessment_runs)),
sizes AS (SELECT repository, run_date, count(DISTINCT regexp_replace(package, '^\s+|\s+$', '', 'g')) AS packages, count(*) AS rows
          FROM assessment_runs GROUP BY 1, 2)
SELECT s.repository, s.run_date, s.packages::BIGINT AS packages, s.rows::BIGINT AS rows,
  CASE WHEN r.prev_run IS NOT NULL THEN (SELECT count(*) FROM p cur WHERE cur.repository = s.repository AND cur.run_date = s.run_date
       AND NOT EXISTS (SELECT 1 FROM p old WHERE old.repository = s.repository AND old.run_date = r.prev_run AND old.package = cur.package)) END::BIGINT AS added,
  CASE WHEN r.prev_run IS NOT NULL THEN (SELECT count(*) FROM p old WHERE old.repository = s.repository AND old.run_date = r.prev_run
       AND NOT EXISTS (SELECT 1 FROM p cur WHERE cur.repository = s.repository AND cur.run_date = s.run_date AND old.package = cur.package)) END::BIGINT AS removed,
  (s.packages - lag(s.packages) OVER (PARTITION BY s.repository ORDER BY s.run_date))::BIGINT AS change
FROM sizes s JOIN runs r USING (repository, run_date)
