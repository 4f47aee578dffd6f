WITH scored AS (SELECT *, floor((CASE WHEN ((CASE WHEN s_has_news IS NOT NULL THEN 1.0 ELSE 0.0 END) + (CASE WHEN s_yearly_downloads IS NOT NULL THEN 1.0 ELSE 0.0 END) + (CASE WHEN s_issue_close_rate IS NOT NULL THEN 1.0 ELSE 0.0 END) + (CASE WHEN s_days_idle IS NOT NULL THEN 1.0 ELSE 0.0 END) + (CASE WHEN s_test_coverage IS NOT NULL THEN 1.0 ELSE 0.0 END)) > 0 THEN 1.0 - ((CASE WHEN s_has_news IS NOT NULL THEN s_has_news * 1.0 ELSE 0.0 END) + (CASE WHEN s_yearly_downloads IS NOT NULL THEN s_yearly_downloads * 1.0 ELSE 0.0 END) + (CASE WHEN s_issue_close_rate IS NOT NULL THEN s_issue_close_rate * 1.0 ELSE 0.0 END) + (CASE WHEN s_days_idle IS NOT NULL THEN s_days_idle * 1.0 ELSE 0.0 END) + (CASE WHEN s_test_coverage IS NOT NULL THEN s_test_coverage * 1.0 ELSE 0.0 END)) / ((CASE WHEN s_has_news IS NOT NULL THEN 1.0 ELSE 0.0 END) + (CASE WHEN s_yearly_downloads IS NOT NULL THEN 1.0 ELSE 0.0 END) + (CASE WHEN s_issue_close_rate IS NOT NULL THEN 1.0 ELSE 0.0 END) + (CASE WHEN s_days_idle IS NOT NULL THEN 1.0 ELSE 0.0 END) + (CASE WHEN s_test_coverage IS NOT NULL THEN 1.0 ELSE 0.0 END)) END) * 1000000.0 + 0.5) / 1000000.0 AS pkg_score FROM (SELECT *,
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
         THEN test_coverage.value END AS s_test_coverage FROM assessment_runs)), r AS (SELECT * FROM scored WHERE run_date = DATE '2025-08-12'),
b AS (SELECT pkg_score FROM r WHERE repository = 'public' AND pkg_score IS NOT NULL)
SELECT assessment_id, repository, package, pkg_score,
  CASE WHEN pkg_score IS NOT NULL AND (SELECT count(*) FROM b) > 0 THEN
    100.0 * (SELECT count(*) FROM b WHERE b.pkg_score <= p.pkg_score) / (SELECT count(*) FROM b) END AS percentile
FROM r p WHERE repository IN (SELECT repository FROM repositories WHERE kind = 'private')
