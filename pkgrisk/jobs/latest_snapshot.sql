SELECT a.* FROM assessment_runs a
JOIN (SELECT repository, max(run_date) AS run_date FROM assessment_runs GROUP BY 1) m USING (repository, run_date)
