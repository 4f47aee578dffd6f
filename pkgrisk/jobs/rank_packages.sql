SELECT legacy_id, regexp_replace(package, '^\s+|\s+$', '', 'g') AS package, pkg_score, downloads,
  CASE WHEN pkg_score IS NOT NULL THEN 1 + (SELECT count(*) FROM legacy_scored o WHERE o.pkg_score < l.pkg_score) END::BIGINT AS rank_score,
  (1 + (SELECT count(*) FROM legacy_scored o WHERE o.downloads > l.downloads))::BIGINT AS rank_downloads
FROM legacy_scored l
