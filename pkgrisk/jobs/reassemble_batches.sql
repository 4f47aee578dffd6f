SELECT legacy_id AS row_id, 'legacy' AS origin, package, version, end_date AS run_date,
       CAST(NULL AS VARCHAR) AS runtime_version, pkg_score FROM legacy_scored
UNION ALL
SELECT assessment_id, 'assessed', package, version, run_date, runtime_version, CAST(NULL AS DOUBLE) FROM assessment_runs
