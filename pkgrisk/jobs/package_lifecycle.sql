WITH p AS (SELECT DISTINCT repository, regexp_replace(package, '^\s+|\s+$', '', 'g') AS package, run_date FROM assessment_runs),
runs AS (SELECT DISTINCT repository, run_date FROM assessment_runs),
agg AS (SELECT repository, package, min(run_date) AS first_run, max(run_date) AS last_run, count(*) AS runs FROM p GROUP BY 1, 2)
SELECT a.repository, a.package, a.first_run, a.last_run, a.runs::BIGINT AS runs,
       ((SELECT count(*) FROM runs r WHERE r.repository = a.repository AND r.run_date BETWEEN a.first_run AND a.last_run) - a.runs)::BIGINT AS gaps,
       a.last_run = (SELECT max(run_date) FROM runs r WHERE r.repository = a.repository) AS active
FROM agg a
