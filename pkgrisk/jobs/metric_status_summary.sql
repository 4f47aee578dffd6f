WITH agg AS (SELECT run_date, repository,
  struct_pack(ok := count(*) FILTER (WHERE has_news.status = 'ok'), na := count(*) FILTER (WHERE has_news.status = 'na'), error := count(*) FILTER (WHERE has_news.status = 'error'), missing := count(*) FILTER (WHERE has_news IS NULL)) AS has_news,
  struct_pack(ok := count(*) FILTER (WHERE yearly_downloads.status = 'ok'), na := count(*) FILTER (WHERE yearly_downloads.status = 'na'), error := count(*) FILTER (WHERE yearly_downloads.status = 'error'), missing := count(*) FILTER (WHERE yearly_downloads IS NULL)) AS yearly_downloads,
  struct_pack(ok := count(*) FILTER (WHERE issue_close_rate.status = 'ok'), na := count(*) FILTER (WHERE issue_close_rate.status = 'na'), error := count(*) FILTER (WHERE issue_close_rate.status = 'error'), missing := count(*) FILTER (WHERE issue_close_rate IS NULL)) AS issue_close_rate,
  struct_pack(ok := count(*) FILTER (WHERE days_idle.status = 'ok'), na := count(*) FILTER (WHERE days_idle.status = 'na'), error := count(*) FILTER (WHERE days_idle.status = 'error'), missing := count(*) FILTER (WHERE days_idle IS NULL)) AS days_idle,
  struct_pack(ok := count(*) FILTER (WHERE test_coverage.status = 'ok'), na := count(*) FILTER (WHERE test_coverage.status = 'na'), error := count(*) FILTER (WHERE test_coverage.status = 'error'), missing := count(*) FILTER (WHERE test_coverage IS NULL)) AS test_coverage
  FROM assessment_runs GROUP BY 1, 2),
u AS (UNPIVOT agg ON has_news, yearly_downloads, issue_close_rate, days_idle, test_coverage INTO NAME metric VALUE v)
SELECT run_date, repository, metric, v.ok::BIGINT AS ok, v.na::BIGINT AS na, v.error::BIGINT AS error,
       v.missing::BIGINT AS missing FROM u
