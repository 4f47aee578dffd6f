SELECT * FROM assessment_runs WHERE repository = 'public' AND run_date = DATE '2025-08-12'
