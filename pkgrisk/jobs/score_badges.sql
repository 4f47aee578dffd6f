SELECT legacy_id, package, pkg_score,
  CASE WHEN pkg_score IS NULL THEN 'unknown' WHEN pkg_score < 0.3 THEN 'low' WHEN pkg_score < 0.6 THEN 'medium' ELSE 'high' END AS badge
FROM legacy_scored
