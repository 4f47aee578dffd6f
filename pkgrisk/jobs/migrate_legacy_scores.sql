SELECT legacy_id, 'public' AS repository, regexp_replace(package, '^\s+|\s+$', '', 'g') AS package, version, end_date AS run_date,
       '0.2.1' AS scorer_version, CAST(NULL AS VARCHAR) AS runtime_version, pkg_score, has_news, yearly_downloads,
       issue_close_rate, CAST(NULL AS DOUBLE) AS days_idle, test_coverage
FROM legacy_scored
