SELECT * FROM assessment_runs
