SELECT legacy_id, regexp_replace(package, '^\s+|\s+$', '', 'g') AS package, pkg_score,
       row_number() OVER (ORDER BY pkg_score ASC NULLS LAST, encode(regexp_replace(package, '^\s+|\s+$', '', 'g')), legacy_id)::BIGINT AS position
FROM legacy_scored
