WITH dl AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY download_id) AS rn FROM downloads) WHERE rn = 1)
SELECT repository, regexp_replace(package, '^\s+|\s+$', '', 'g') AS package, day, coalesce(sum(count), 0)::BIGINT AS downloads, count(*)::BIGINT AS rows
FROM dl GROUP BY 1, 2, 3
