WITH edges AS (
  SELECT DISTINCT package, dep AS dependency FROM (
    SELECT regexp_replace(package, '^\s+|\s+$', '', 'g') AS package, regexp_replace(unnest(imports), '^\s+|\s+$', '', 'g') AS dep FROM package_index) WHERE dep <> ''), closure AS (
  SELECT package, dependency, min(depth) AS depth FROM (
    WITH RECURSIVE reach(package, dependency, depth) USING KEY (package, dependency) AS (
      SELECT package, dependency, 1 FROM edges
      UNION
      SELECT r.package, e.dependency, r.depth + 1 FROM reach r JOIN edges e ON e.package = r.dependency
      WHERE NOT EXISTS (SELECT 1 FROM recurring.reach x WHERE x.package = r.package AND x.dependency = e.dependency))
    SELECT * FROM reach) WHERE package <> dependency GROUP BY 1, 2), scored AS (SELECT *, floor((CASE WHEN ((CASE WHEN s_has_news IS NOT NULL THEN 1.0 ELSE 0.0 END) + (CASE WHEN s_yearly_downloads IS NOT NULL THEN 1.0 ELSE 0.0 END) + (CASE WHEN s_issue_close_rate IS NOT NULL THEN 1.0 ELSE 0.0 END) + (CASE WHEN s_days_idle IS NOT NULL THEN 1.0 ELSE 0.0 END) + (CASE WHEN s_test_coverage IS NOT NULL THEN 1.0 ELSE 0.0 END)) > 0 THEN 1.0 - ((CASE WHEN s_has_news IS NOT NULL THEN s_has_news * 1.0 ELSE 0.0 END) + (CASE WHEN s_yearly_downloads IS NOT NULL THEN s_yearly_downloads * 1.0 ELSE 0.0 END) + (CASE WHEN s_issue_close_rate IS NOT NULL THEN s_issue_close_rate * 1.0 ELSE 0.0 END) + (CASE WHEN s_days_idle IS NOT NULL THEN s_days_idle * 1.0 ELSE 0.0 END) + (CASE WHEN s_test_coverage IS NOT NULL THEN s_test_coverage * 1.0 ELSE 0.0 END)) / ((CASE WHEN s_has_news IS NOT NULL THEN 1.0 ELSE 0.0 END) + (CASE WHEN s_yearly_downloads IS NOT NULL THEN 1.0 ELSE 0.0 END) + (CASE WHEN s_issue_close_rate IS NOT NULL THEN 1.0 ELSE 0.0 END) + (CASE WHEN s_days_idle IS NOT NULL THEN 1.0 ELSE 0.0 END) + (CASE WHEN s_test_coverage IS NOT NULL THEN 1.0 ELSE 0.0 END)) END) * 1000000.0 + 0.5) / 1000000.0 AS pkg_score FROM (SELECT *,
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
         THEN test_coverage.value END AS s_test_coverage FROM assessment_runs)),
own AS (SELECT tp AS package, pkg_score AS own_score FROM (
  SELECT regexp_replace(package, '^\s+|\s+$', '', 'g') AS tp, pkg_score, row_number() OVER (PARTITION BY regexp_replace(package, '^\s+|\s+$', '', 'g') ORDER BY assessment_id) AS rn
  FROM scored WHERE run_date = DATE '2025-08-12') WHERE rn = 1),
listed AS (SELECT DISTINCT regexp_replace(package, '^\s+|\s+$', '', 'g') AS package FROM package_index),
reach AS (SELECT package, dependency AS name FROM closure UNION ALL SELECT package, package FROM listed),
best AS (SELECT r.package, first(o.own_score ORDER BY o.own_score DESC, encode(r.name)) AS inherited_score,
                first(r.name ORDER BY o.own_score DESC, encode(r.name)) AS worst_source
         FROM reach r JOIN own o ON o.package = r.name WHERE o.own_score IS NOT NULL GROUP BY r.package)
SELECT l.package, o.own_score, b.inherited_score, b.worst_source
FROM listed l LEFT JOIN own o USING (package) LEFT JOIN best b USING (package)
