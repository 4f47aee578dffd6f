WITH dl AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY download_id) AS rn FROM downloads) WHERE rn = 1)
SELECT download_id, repository, regexp_replace(package, '^\s+|\s+$', '', 'g') AS package, version, day, country, count, ingested_at
FROM dl WHERE count IS NOT NULL AND count >= 0
