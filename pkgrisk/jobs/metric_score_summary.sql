WITH scored AS (
  SELECT *,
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
         THEN test_coverage.value END AS s_test_coverage
  FROM assessment_runs),
picked AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY repository, regexp_replace(package, '^\s+|\s+$', '', 'g'), run_date
      ORDER BY assessment_id) AS rn
    FROM scored) WHERE rn = 1),
per_run AS (
  SELECT repository, run_date, count(*) AS packages,
    count(s_has_news) AS n0, floor(avg(s_has_news) * 1000000.0 + 0.5) / 1000000.0 AS mean0, min(s_has_news) AS min0, max(s_has_news) AS max0,
    count(s_yearly_downloads) AS n1, floor(avg(s_yearly_downloads) * 1000000.0 + 0.5) / 1000000.0 AS mean1, min(s_yearly_downloads) AS min1, max(s_yearly_downloads) AS max1,
    count(s_issue_close_rate) AS n2, floor(avg(s_issue_close_rate) * 1000000.0 + 0.5) / 1000000.0 AS mean2, min(s_issue_close_rate) AS min2, max(s_issue_close_rate) AS max2,
    count(s_days_idle) AS n3, floor(avg(s_days_idle) * 1000000.0 + 0.5) / 1000000.0 AS mean3, min(s_days_idle) AS min3, max(s_days_idle) AS max3,
    count(s_test_coverage) AS n4, floor(avg(s_test_coverage) * 1000000.0 + 0.5) / 1000000.0 AS mean4, min(s_test_coverage) AS min4, max(s_test_coverage) AS max4
  FROM picked GROUP BY repository, run_date),
long AS (
  SELECT repository, run_date, 'has_news' AS metric, packages, n0 AS scored, mean0 AS mean_score, min0 AS min_score, max0 AS max_score FROM per_run
  UNION ALL SELECT repository, run_date, 'yearly_downloads', packages, n1, mean1, min1, max1 FROM per_run
  UNION ALL SELECT repository, run_date, 'issue_close_rate', packages, n2, mean2, min2, max2 FROM per_run
  UNION ALL SELECT repository, run_date, 'days_idle', packages, n3, mean3, min3, max3 FROM per_run
  UNION ALL SELECT repository, run_date, 'test_coverage', packages, n4, mean4, min4, max4 FROM per_run)
SELECT repository, run_date, metric, CAST(packages AS BIGINT) AS packages, CAST(scored AS BIGINT) AS scored,
  CAST(mean_score AS DOUBLE) AS mean_score, CAST(min_score AS DOUBLE) AS min_score, CAST(max_score AS DOUBLE) AS max_score,
  lag(run_date) OVER w AS prev_run,
  CAST(mean_score AS DOUBLE) - CAST(lag(mean_score) OVER w AS DOUBLE) AS mean_change
FROM long WINDOW w AS (PARTITION BY repository, metric ORDER BY run_date)
