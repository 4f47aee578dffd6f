WITH probe AS (
  SELECT * FROM assessment_runs
  WHERE repository = 'public' AND run_date = DATE '2025-08-12' AND regexp_replace(package, '^\s+|\s+$', '', 'g') = 'datakit'),
flags AS (
  SELECT
    bool_or(has_news.status = 'ok' AND has_news.value IS NOT NULL) AS has_news,
    bool_or(yearly_downloads.status = 'ok' AND yearly_downloads.value IS NOT NULL AND yearly_downloads.value >= 0) AS yearly_downloads,
    bool_or(issue_close_rate.status = 'ok' AND issue_close_rate.value IS NOT NULL AND NOT isnan(issue_close_rate.value)
            AND issue_close_rate.value BETWEEN 0 AND 1) AS issue_close_rate,
    bool_or(days_idle.status = 'ok' AND days_idle.value IS NOT NULL AND days_idle.value >= 0) AS days_idle,
    bool_or(test_coverage.status = 'ok' AND test_coverage.value IS NOT NULL AND NOT isnan(test_coverage.value)
            AND test_coverage.value BETWEEN 0 AND 1) AS test_coverage
  FROM probe),
per AS (UNPIVOT flags ON has_news, yearly_downloads, issue_close_rate, days_idle, test_coverage INTO NAME metric VALUE ok)
SELECT c.metric, CASE WHEN coalesce(p.ok, false) THEN 1.0 ELSE 0.0 END AS weight
FROM (SELECT DISTINCT metric FROM metric_catalog) c LEFT JOIN per p USING (metric)
