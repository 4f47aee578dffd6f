SELECT repository, package,
  first(version ORDER BY k DESC NULLS LAST, index_row_id) AS version,
  first(index_row_id ORDER BY k DESC NULLS LAST, index_row_id) AS index_row_id,
  first(license ORDER BY k DESC NULLS LAST, index_row_id) AS license,
  first(published_at ORDER BY k DESC NULLS LAST, index_row_id) AS published_at,
  count(*)::BIGINT AS listings
FROM (SELECT * EXCLUDE (package), regexp_replace(package, '^\s+|\s+$', '', 'g') AS package, list_transform(string_split_regex(version, '[.\-]'), lambda x: TRY_CAST(x AS BIGINT)) AS k FROM package_index)
GROUP BY repository, package
