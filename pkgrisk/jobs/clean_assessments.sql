SELECT assessment_id, repository, package, version, run_date, scorer_version, runtime_version, CASE WHEN has_news IS NULL THEN NULL ELSE struct_pack(value := CASE WHEN has_news.status = 'error' THEN NULL ELSE has_news.value END, status := has_news.status, error := CASE WHEN has_news.status = 'error' THEN 'pkg_metric_error' ELSE has_news.error END) END AS has_news, CASE WHEN yearly_downloads IS NULL THEN NULL ELSE struct_pack(value := CASE WHEN yearly_downloads.status = 'error' THEN NULL ELSE yearly_downloads.value END, status := yearly_downloads.status, error := CASE WHEN yearly_downloads.status = 'error' THEN 'pkg_metric_error' ELSE yearly_downloads.error END) END AS yearly_downloads, CASE WHEN issue_close_rate IS NULL THEN NULL ELSE struct_pack(value := CASE WHEN issue_close_rate.status = 'error' THEN NULL ELSE issue_close_rate.value END, status := issue_close_rate.status, error := CASE WHEN issue_close_rate.status = 'error' THEN 'pkg_metric_error' ELSE issue_close_rate.error END) END AS issue_close_rate, CASE WHEN days_idle IS NULL THEN NULL ELSE struct_pack(value := CASE WHEN days_idle.status = 'error' THEN NULL ELSE days_idle.value END, status := days_idle.status, error := CASE WHEN days_idle.status = 'error' THEN 'pkg_metric_error' ELSE days_idle.error END) END AS days_idle, CASE WHEN test_coverage IS NULL THEN NULL ELSE struct_pack(value := CASE WHEN test_coverage.status = 'error' THEN NULL ELSE test_coverage.value END, status := test_coverage.status, error := CASE WHEN test_coverage.status = 'error' THEN 'pkg_metric_error' ELSE test_coverage.error END) END AS test_coverage
FROM assessment_runs
