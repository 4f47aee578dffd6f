WITH rows AS (
  SELECT assessment_id, repository, trim(package) AS package,
    [CASE WHEN has_news.status = 'ok' AND has_news.value IS NOT NULL THEN has_news.value::INT::DOUBLE END,
     CASE WHEN yearly_downloads.status = 'ok' AND yearly_downloads.value >= 0 THEN yearly_downloads.value / (yearly_downloads.value + 100.0) END,
     CASE WHEN issue_close_rate.status = 'ok' AND issue_close_rate.value BETWEEN 0 AND 1 THEN issue_close_rate.value END,
     CASE WHEN days_idle.status = 'ok' AND days_idle.value >= 0 THEN 1 - least(days_idle.value, 365) / 365.0 END,
     CASE WHEN test_coverage.status = 'ok' AND test_coverage.value BETWEEN 0 AND 1 THEN test_coverage.value END] AS scores
  FROM assessment_runs WHERE run_date = DATE '2025-08-12'
), scored AS (
  SELECT repository, package, assessment_id, i, scores[i] AS score FROM rows, range(1, 6) t(i) WHERE scores[i] IS NOT NULL
), probes AS (
  SELECT repository, package, coalesce(list_sort(list(DISTINCT i) FILTER (i IS NOT NULL)), []) AS chosen
  FROM (SELECT DISTINCT repository, package FROM rows) LEFT JOIN scored USING (repository, package) GROUP BY ALL
), free AS (
  SELECT repository, coalesce(list_sort(list(DISTINCT i) FILTER (i IS NOT NULL)), []) AS everything
  FROM (SELECT DISTINCT repository FROM rows) LEFT JOIN scored USING (repository) GROUP BY ALL
), sets AS (
  SELECT repository, chosen, sum(n)::BIGINT AS probes FROM (
    SELECT repository, chosen, 1 AS n FROM probes UNION ALL SELECT repository, everything, 0 FROM free) GROUP BY ALL
), shifts AS (
  SELECT s.repository, s.chosen, r.assessment_id, avg(r.score) FILTER (list_contains(s.chosen, r.i)) AS mine, avg(r.score) AS free
  FROM sets s JOIN scored r USING (repository) GROUP BY ALL
)
SELECT repository, list_aggregate(list_sort(list_transform(chosen, lambda i: ['has_news', 'yearly_downloads', 'issue_close_rate', 'days_idle', 'test_coverage'][i])), 'string_agg', ',') AS metrics,
  any_value(probes) AS probes, chosen = everything AS probe_free, count(mine) AS scored, floor(avg(abs(mine - s.free)) * 1e6 + 0.5) / 1e6 AS mean_shift
FROM sets JOIN free USING (repository) LEFT JOIN shifts s USING (repository, chosen) GROUP BY repository, chosen, everything
