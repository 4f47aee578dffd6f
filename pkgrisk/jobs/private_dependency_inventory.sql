WITH RECURSIVE edges AS (
  SELECT DISTINCT trim(package) AS package, trim(dependency) AS dependency
  FROM (SELECT package, unnest(imports) AS dependency FROM package_index) WHERE trim(dependency) <> ''
), roots AS (
  SELECT DISTINCT trim(package) AS package FROM package_index WHERE repository IN (SELECT repository FROM repositories WHERE kind = 'private')
), reached(package, depth) USING KEY (package) AS (
  SELECT package, 0 FROM roots
  UNION
  SELECT DISTINCT e.dependency, r.depth + 1 FROM reached r JOIN edges e USING (package)
  WHERE NOT EXISTS (FROM recurring.reached k WHERE k.package = e.dependency)
), risks AS (
  SELECT DISTINCT ON (trim(package)) trim(package) AS package,
    [CASE WHEN has_news.status = 'ok' AND has_news.value IS NOT NULL THEN has_news.value::INT::DOUBLE END,
     CASE WHEN yearly_downloads.status = 'ok' AND yearly_downloads.value >= 0 THEN yearly_downloads.value / (yearly_downloads.value + 100.0) END,
     CASE WHEN issue_close_rate.status = 'ok' AND issue_close_rate.value BETWEEN 0 AND 1 THEN issue_close_rate.value END,
     CASE WHEN days_idle.status = 'ok' AND days_idle.value >= 0 THEN 1 - least(days_idle.value, 365) / 365.0 END,
     CASE WHEN test_coverage.status = 'ok' AND test_coverage.value BETWEEN 0 AND 1 THEN test_coverage.value END] AS scores
  FROM assessment_runs WHERE run_date = DATE '2025-08-12' ORDER BY assessment_id
)
SELECT package, depth, (SELECT count(*) FROM edges e JOIN roots r USING (package) WHERE e.dependency = x.package) AS direct_users,
  package IN (SELECT trim(package) FROM package_index) AS listed,
  floor((1 - list_avg(list_filter(scores, lambda s: s IS NOT NULL))) * 1e6 + 0.5) / 1e6 AS pkg_score
FROM reached x LEFT JOIN risks USING (package) WHERE depth > 0
