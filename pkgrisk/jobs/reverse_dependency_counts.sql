WITH edges AS (
  SELECT DISTINCT package, dep AS dependency FROM (
    SELECT regexp_replace(package, '^\s+|\s+$', '', 'g') AS package, regexp_replace(unnest(imports), '^\s+|\s+$', '', 'g') AS dep FROM package_index) WHERE dep <> ''),
listed AS (SELECT DISTINCT regexp_replace(package, '^\s+|\s+$', '', 'g') AS package FROM package_index)
SELECT dependency AS package, count(*)::BIGINT AS importers, dependency IN (SELECT package FROM listed) AS listed
FROM edges GROUP BY dependency
