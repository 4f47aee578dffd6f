SELECT assessment_id, repository, package, run_date, floor((1.0 - (coalesce(s_has_news, 0.0) * 1.0 + coalesce(s_yearly_downloads, 0.0) * 1.0 + coalesce(s_issue_close_rate, 0.0) * 1.0 + coalesce(s_days_idle, 0.0) * 1.0 + coalesce(s_test_coverage, 0.0) * 1.0) / (1.0 + 1.0 + 1.0 + 1.0 + 1.0)) * 1000000.0 + 0.5) / 1000000.0 AS pkg_score
FROM (SELECT *,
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
         THEN test_coverage.value END AS s_test_coverage FROM assessment_runs)
