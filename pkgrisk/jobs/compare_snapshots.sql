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
         THEN test_coverage.value END AS s_test_coverage FROM assessment_runs)), picked AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, regexp_replace(package, '^\s+|\s+$', '', 'g') AS tpackage,
           row_number() OVER (PARTITION BY repository, regexp_replace(package, '^\s+|\s+$', '', 'g'), run_date ORDER BY assessment_id) AS rn
    FROM scored) WHERE rn = 1),
o AS (SELECT * FROM picked WHERE run_date = DATE '2025-02-12'),
n AS (SELECT * FROM picked WHERE run_date = DATE '2025-08-12')
SELECT coalesce(n.repository, o.repository) AS repository, coalesce(n.tpackage, o.tpackage) AS package,
  CASE WHEN o.tpackage IS NULL THEN 'added' WHEN n.tpackage IS NULL THEN 'removed'
       WHEN n.pkg_score IS DISTINCT FROM o.pkg_score OR n.s_has_news IS DISTINCT FROM o.s_has_news OR n.s_yearly_downloads IS DISTINCT FROM o.s_yearly_downloads OR n.s_issue_close_rate IS DISTINCT FROM o.s_issue_close_rate OR n.s_days_idle IS DISTINCT FROM o.s_days_idle OR n.s_test_coverage IS DISTINCT FROM o.s_test_coverage THEN 'changed' ELSE 'unchanged' END AS change,
  o.pkg_score AS old_score, n.pkg_score AS new_score, n.pkg_score - o.pkg_score AS score_delta,
  CAST(CASE WHEN n.s_days_idle IS DISTINCT FROM o.s_days_idle THEN ['days_idle'] ELSE [] END || CASE WHEN n.s_has_news IS DISTINCT FROM o.s_has_news THEN ['has_news'] ELSE [] END || CASE WHEN n.s_issue_close_rate IS DISTINCT FROM o.s_issue_close_rate THEN ['issue_close_rate'] ELSE [] END || CASE WHEN n.s_test_coverage IS DISTINCT FROM o.s_test_coverage THEN ['test_coverage'] ELSE [] END || CASE WHEN n.s_yearly_downloads IS DISTINCT FROM o.s_yearly_downloads THEN ['yearly_downloads'] ELSE [] END AS VARCHAR[]) AS changed_metrics,
  CASE WHEN n.version IS NOT NULL AND o.version IS NOT NULL THEN list_transform(string_split_regex(n.version, '[.\-]'), lambda x: TRY_CAST(x AS BIGINT)) > list_transform(string_split_regex(o.version, '[.\-]'), lambda x: TRY_CAST(x AS BIGINT)) END AS version_up,
  CASE WHEN n.scorer_version IS NOT NULL AND o.scorer_version IS NOT NULL THEN list_transform(string_split_regex(n.scorer_version, '[.\-]'), lambda x: TRY_CAST(x AS BIGINT)) > list_transform(string_split_regex(o.scorer_version, '[.\-]'), lambda x: TRY_CAST(x AS BIGINT)) END AS scorer_up
FROM o FULL OUTER JOIN n ON o.repository = n.repository AND o.tpackage = n.tpackage
