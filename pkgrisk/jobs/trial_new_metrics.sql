WITH rows AS (
  SELECT assessment_id, repository, trim(package) AS package, version,
    CASE WHEN has_news.status = 'ok' AND has_news.value IS NOT NULL THEN CASE WHEN has_news.value THEN 1.0 ELSE 0.0 END END AS s1,
    CASE WHEN yearly_downloads.status = 'ok' AND yearly_downloads.value >= 0
         THEN yearly_downloads.value::DOUBLE / (yearly_downloads.value + 100) END AS s2,
    CASE WHEN issue_close_rate.status = 'ok' AND issue_close_rate.value BETWEEN 0 AND 1 THEN issue_close_rate.value END AS s3,
    CASE WHEN days_idle.status = 'ok' AND days_idle.value >= 0 THEN 1 - least(days_idle.value, 365)::DOUBLE / 365 END AS s4,
    CASE WHEN test_coverage.status = 'ok' AND test_coverage.value BETWEEN 0 AND 1 THEN test_coverage.value END AS s5
  FROM assessment_runs WHERE run_date = DATE '2025-08-12'
), notes AS (
  SELECT repository, trim(package) AS package, version FROM release_notes WHERE fetch_error IS NULL
), edges AS (
  SELECT DISTINCT trim(package) AS importer, trim(dependency) AS package
  FROM (SELECT package, unnest(imports) AS dependency FROM package_index)
), trial AS (
  SELECT r.*,
    CASE WHEN r.version IS NOT NULL AND EXISTS (FROM notes n WHERE n.repository = r.repository AND n.package = r.package)
         THEN CASE WHEN EXISTS (FROM notes n WHERE n.repository = r.repository AND n.package = r.package AND n.version = r.version)
              THEN 1.0 ELSE 0.0 END END AS s6,
    coalesce(i.n, 0)::DOUBLE / (coalesce(i.n, 0) + 1) AS s7
  FROM rows r
  LEFT JOIN (SELECT package, count(*) AS n FROM edges WHERE importer <> package GROUP BY package) i USING (package)
), scored AS (
  SELECT *,
    floor((1 - list_avg(list_filter([s1, s2, s3, s4, s5], lambda s: s IS NOT NULL))) * 1e6 + 0.5) / 1e6 AS old_score,
    floor((1 - list_avg(list_filter([s1, s2, s3, s4, s5, s6, s7], lambda s: s IS NOT NULL))) * 1e6 + 0.5) / 1e6 AS new_score
  FROM trial
)
SELECT assessment_id, repository, package, s6::DOUBLE AS news_current, s7 AS importers, old_score, new_score,
  CASE WHEN old_score IS NOT NULL THEN
    100.0 * count(old_score) OVER (PARTITION BY repository ORDER BY old_score NULLS LAST) / count(old_score) OVER (PARTITION BY repository) END,
  CASE WHEN new_score IS NOT NULL THEN
    100.0 * count(new_score) OVER (PARTITION BY repository ORDER BY new_score NULLS LAST) / count(new_score) OVER (PARTITION BY repository) END
FROM scored
