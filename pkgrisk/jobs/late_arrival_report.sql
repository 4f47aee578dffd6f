WITH dl AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY download_id) AS rn FROM downloads) WHERE rn = 1),
t AS (SELECT repository, CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS ingest_date, CAST(CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) - day AS INTEGER) AS lag FROM dl)
SELECT repository, ingest_date, count(*)::BIGINT AS rows, count(*) FILTER (WHERE lag > 3)::BIGINT AS late_rows,
       max(lag) AS max_lag_days FROM t GROUP BY 1, 2
