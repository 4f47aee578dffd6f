WITH s AS (SELECT *,
    CASE WHEN has_news.status = 'ok' AND has_news.value IS NOT NULL
         THEN CASE WHEN has_news.value THEN 1.0 ELSE 0.0 END END AS s_has_news,
    CASE WHEN yearly_downloads.status = 'ok' AND yearly_downloads.value IS NOT NULL AND yearly_downloads.value >= 0
         THEN yearly_downloads.value / (yearly_downloads.value + 100.0) END AS s_yearly_downloads,
    CASE WHEN issue_close_rate.status = 'ok' AND issue_close_rate.value IS NOT NULL AND NOT isnan(issue_close_rate.value)
              AND issue_close_rate.value >= 0 AND issue_close_rate.value <= 1
         THEN issue_close_rate.value END AS s_issue_close_rate,
    CASE WHEN days_idle.status = 'ok' AND days_idle.value IS NOT NULL AND days_idle.value >= 0
         THEN 1.0 - least(days_idle.value, 365) / 365.0 END AS s_days_idle,
    CASE WHEN test_coverage.status = 'ok' AND test_coverage.value IS NOT NULL AND NOT isnan(test_coverage.value)
              AND test_coverage.value >= 0 AND test_coverage.value <= 1
         THEN test_coverage.value END AS s_test_coverage FROM assessment_runs WHERE run_date = DATE '2025-08-12')
SELECT assessment_id, repository, package, 'has_news' AS metric, 'error' AS reason FROM s WHERE has_news.status = 'error'
UNION ALL SELECT assessment_id, repository, package, 'has_news', 'out_of_range' FROM s WHERE has_news.status = 'ok' AND has_news.value IS NOT NULL AND s_has_news IS NULL
UNION ALL SELECT assessment_id, repository, package, 'has_news', 'missing_weighted' FROM s WHERE s_has_news IS NULL
UNION ALL SELECT assessment_id, repository, package, 'yearly_downloads' AS metric, 'error' AS reason FROM s WHERE yearly_downloads.status = 'error'
UNION ALL SELECT assessment_id, repository, package, 'yearly_downloads', 'out_of_range' FROM s WHERE yearly_downloads.status = 'ok' AND yearly_downloads.value IS NOT NULL AND s_yearly_downloads IS NULL
UNION ALL SELECT assessment_id, repository, package, 'yearly_downloads', 'missing_weighted' FROM s WHERE s_yearly_downloads IS NULL
UNION ALL SELECT assessment_id, repository, package, 'issue_close_rate' AS metric, 'error' AS reason FROM s WHERE issue_close_rate.status = 'error'
UNION ALL SELECT assessment_id, repository, package, 'issue_close_rate', 'out_of_range' FROM s WHERE issue_close_rate.status = 'ok' AND issue_close_rate.value IS NOT NULL AND s_issue_close_rate IS NULL
UNION ALL SELECT assessment_id, repository, package, 'issue_close_rate', 'missing_weighted' FROM s WHERE s_issue_close_rate IS NULL
UNION ALL SELECT assessment_id, repository, package, 'days_idle' AS metric, 'error' AS reason FROM s WHERE days_idle.status = 'error'
UNION ALL SELECT assessment_id, repository, package, 'days_idle', 'out_of_range' FROM s WHERE days_idle.status = 'ok' AND days_idle.value IS NOT NULL AND s_days_idle IS NULL
UNION ALL SELECT assessment_id, repository, package, 'days_idle', 'missing_weighted' FROM s WHERE s_days_idle IS NULL
UNION ALL SELECT assessment_id, repository, package, 'test_coverage' AS metric, 'error' AS reason FROM s WHERE test_coverage.status = 'error'
UNION ALL SELECT assessment_id, repository, package, 'test_coverage', 'out_of_range' FROM s WHERE test_coverage.status = 'ok' AND test_coverage.value IS NOT NULL AND s_test_coverage IS NULL
UNION ALL SELECT assessment_id, repository, package, 'test_coverage', 'present_unweighted' FROM s WHERE s_test_coverage IS NOT NULL
UNION ALL SELECT assessment_id, repository, package, 'pkg_score', 'no_score' FROM s WHERE s_has_news IS NULL AND s_yearly_downloads IS NULL AND s_issue_close_rate IS NULL AND s_days_idle IS NULL
