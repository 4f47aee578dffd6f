WITH rows AS (
  SELECT DISTINCT ON (repository, trim(package), run_date) repository, trim(package) AS package, run_date,
    [CASE WHEN has_news.status = 'ok' AND has_news.value IS NOT NULL THEN has_news.value::INT::DOUBLE END,
     CASE WHEN yearly_downloads.status = 'ok' AND yearly_downloads.value >= 0 THEN yearly_downloads.value / (yearly_downloads.value + 100.0) END,
     CASE WHEN issue_close_rate.status = 'ok' AND issue_close_rate.value BETWEEN 0 AND 1 THEN issue_close_rate.value END,
     CASE WHEN days_idle.status = 'ok' AND days_idle.value >= 0 THEN 1 - least(days_idle.value, 365) / 365.0 END,
     CASE WHEN test_coverage.status = 'ok' AND test_coverage.value BETWEEN 0 AND 1 THEN test_coverage.value END] AS scores
  FROM assessment_runs ORDER BY assessment_id
), runs AS (
  SELECT repository, run_date, lead(run_date) OVER (PARTITION BY repository ORDER BY run_date) AS next_run
  FROM (SELECT DISTINCT repository, run_date FROM assessment_runs)
), weights AS (
  SELECT scheme, list_transform(['has_news', 'yearly_downloads', 'issue_close_rate', 'days_idle', 'test_coverage'], lambda m: coalesce(map_from_entries(list((metric, weight)))[m], 0)) AS w FROM weight_schemes GROUP BY scheme
), scored AS (
  SELECT r.repository, r.run_date, scheme,
    NOT EXISTS (FROM rows n WHERE n.repository = r.repository AND n.package = r.package AND n.run_date = next_run) AS removed,
    list_sum(list_transform(range(1, 6), lambda i: CASE WHEN scores[i] IS NOT NULL THEN w[i] * scores[i] ELSE 0 END)) AS ws,
    list_sum(list_transform(range(1, 6), lambda i: CASE WHEN scores[i] IS NOT NULL THEN w[i] ELSE 0 END)) AS total
  FROM rows r JOIN runs USING (repository, run_date) CROSS JOIN weights WHERE next_run IS NOT NULL
), risks AS (
  SELECT repository, run_date, scheme, removed, CASE WHEN total > 0 THEN floor((1 - ws / total) * 1e6 + 0.5) / 1e6 END AS risk FROM scored
), pairs AS (
  SELECT g.repository, g.run_date, g.scheme, avg(CASE WHEN g.risk > k.risk THEN 1.0 WHEN g.risk = k.risk THEN 0.5 ELSE 0 END) AS auc
  FROM risks g JOIN risks k USING (repository, run_date, scheme)
  WHERE g.removed AND NOT k.removed AND g.risk IS NOT NULL AND k.risk IS NOT NULL GROUP BY ALL
)
SELECT repository, run_date, scheme, count(risk) FILTER (removed) AS removed, count(risk) FILTER (NOT removed) AS kept, any_value(auc) AS auc
FROM risks LEFT JOIN pairs USING (repository, run_date, scheme) GROUP BY ALL
