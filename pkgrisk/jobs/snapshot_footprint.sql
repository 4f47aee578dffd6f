WITH agg AS (SELECT run_date AS rd,
  struct_pack(b := sum(CASE WHEN assessment_id IS NULL THEN 0 ELSE 8 END)::BIGINT, t := sum(0)::BIGINT, n := count(assessment_id)::BIGINT) AS "assessment_id",
  struct_pack(b := sum(coalesce(strlen(repository), 0))::BIGINT, t := sum(0)::BIGINT, n := count(repository)::BIGINT) AS "repository",
  struct_pack(b := sum(coalesce(strlen(package), 0))::BIGINT, t := sum(0)::BIGINT, n := count(package)::BIGINT) AS "package",
  struct_pack(b := sum(coalesce(strlen(version), 0))::BIGINT, t := sum(0)::BIGINT, n := count(version)::BIGINT) AS "version",
  struct_pack(b := sum(CASE WHEN run_date IS NULL THEN 0 ELSE 4 END)::BIGINT, t := sum(0)::BIGINT, n := count(run_date)::BIGINT) AS "run_date",
  struct_pack(b := sum(coalesce(strlen(scorer_version), 0))::BIGINT, t := sum(0)::BIGINT, n := count(scorer_version)::BIGINT) AS "scorer_version",
  struct_pack(b := sum(coalesce(strlen(runtime_version), 0))::BIGINT, t := sum(0)::BIGINT, n := count(runtime_version)::BIGINT) AS "runtime_version",
  struct_pack(b := sum(CASE WHEN has_news IS NULL THEN 0 ELSE (CASE WHEN has_news.value IS NULL THEN 0 ELSE 1 END) + coalesce(strlen(has_news.status), 0) + coalesce(strlen(has_news.error), 0) + coalesce(strlen(has_news.trace), 0) END)::BIGINT, t := sum(CASE WHEN has_news IS NULL THEN 0 ELSE coalesce(strlen(has_news.trace), 0) END)::BIGINT, n := count(has_news)::BIGINT) AS "has_news",
  struct_pack(b := sum(CASE WHEN yearly_downloads IS NULL THEN 0 ELSE (CASE WHEN yearly_downloads.value IS NULL THEN 0 ELSE 8 END) + coalesce(strlen(yearly_downloads.status), 0) + coalesce(strlen(yearly_downloads.error), 0) + coalesce(strlen(yearly_downloads.trace), 0) END)::BIGINT, t := sum(CASE WHEN yearly_downloads IS NULL THEN 0 ELSE coalesce(strlen(yearly_downloads.trace), 0) END)::BIGINT, n := count(yearly_downloads)::BIGINT) AS "yearly_downloads",
  struct_pack(b := sum(CASE WHEN issue_close_rate IS NULL THEN 0 ELSE (CASE WHEN issue_close_rate.value IS NULL THEN 0 ELSE 8 END) + coalesce(strlen(issue_close_rate.status), 0) + coalesce(strlen(issue_close_rate.error), 0) + coalesce(strlen(issue_close_rate.trace), 0) END)::BIGINT, t := sum(CASE WHEN issue_close_rate IS NULL THEN 0 ELSE coalesce(strlen(issue_close_rate.trace), 0) END)::BIGINT, n := count(issue_close_rate)::BIGINT) AS "issue_close_rate",
  struct_pack(b := sum(CASE WHEN days_idle IS NULL THEN 0 ELSE (CASE WHEN days_idle.value IS NULL THEN 0 ELSE 4 END) + coalesce(strlen(days_idle.status), 0) + coalesce(strlen(days_idle.error), 0) + coalesce(strlen(days_idle.trace), 0) END)::BIGINT, t := sum(CASE WHEN days_idle IS NULL THEN 0 ELSE coalesce(strlen(days_idle.trace), 0) END)::BIGINT, n := count(days_idle)::BIGINT) AS "days_idle",
  struct_pack(b := sum(CASE WHEN test_coverage IS NULL THEN 0 ELSE (CASE WHEN test_coverage.value IS NULL THEN 0 ELSE 8 END) + coalesce(strlen(test_coverage.status), 0) + coalesce(strlen(test_coverage.error), 0) + coalesce(strlen(test_coverage.trace), 0) END)::BIGINT, t := sum(CASE WHEN test_coverage IS NULL THEN 0 ELSE coalesce(strlen(test_coverage.trace), 0) END)::BIGINT, n := count(test_coverage)::BIGINT) AS "test_coverage"
  FROM assessment_runs GROUP BY run_date),
u AS (UNPIVOT agg ON "assessment_id", "repository", "package", "version", "run_date", "scorer_version", "runtime_version", "has_news", "yearly_downloads", "issue_close_rate", "days_idle", "test_coverage" INTO NAME "column" VALUE v)
SELECT rd AS run_date, "column", v.b AS bytes, v.t AS trace_bytes, v.n AS non_null FROM u
