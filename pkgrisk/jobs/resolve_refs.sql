WITH names AS (
  SELECT DISTINCT repository, regexp_replace(package, '^\s+|\s+$', '', 'g') AS package FROM (
    SELECT repository, package FROM downloads
    UNION ALL SELECT repository, package FROM issues
    UNION ALL SELECT repository, package FROM release_notes)),
idx AS (SELECT repository, regexp_replace(package, '^\s+|\s+$', '', 'g') AS package, version, list_transform(string_split_regex(version, '[.\-]'), lambda x: TRY_CAST(x AS BIGINT)) AS k FROM package_index),
listed AS (
  SELECT repository, package,
         first(version ORDER BY k DESC, version DESC) FILTER (WHERE version IS NOT NULL) AS version
  FROM idx GROUP BY repository, package)
SELECT n.repository, n.package, l.package IS NOT NULL AS listed, l.version,
       CASE WHEN l.package IS NOT NULL THEN 'index' ELSE 'unlisted' END AS source
FROM names n LEFT JOIN listed l USING (repository, package)
