WITH listed AS (
  SELECT DISTINCT repository, fetched_at::DATE AS run_date, trim(unnest(regexp_extract_all(body, '(?m)^Package:(.*)$', 1)), E' \t\r\n') AS package
  FROM index_dcf
), days AS (
  SELECT l.repository, l.run_date, l.package, sum(d.count) FILTER (l.run_date - d.day < 365) AS total, max(d.day) AS last_day
  FROM listed l JOIN (SELECT DISTINCT download_id, repository, trim(package) AS package, day, count FROM downloads) d
    ON d.repository = l.repository AND d.package = l.package AND d.day <= l.run_date
  GROUP BY ALL
), states AS (
  SELECT l.repository, l.run_date, l.package, i.issue_id,
    arg_max(lower(trim(i.state)), (i.updated_at, i.event_id)) FILTER (i.state IS NOT NULL AND i.updated_at::DATE <= l.run_date) AS state
  FROM listed l JOIN issues i
    ON i.repository = l.repository AND trim(i.package) = l.package AND i.opened_at::DATE <= l.run_date
  GROUP BY ALL
), rates AS (
  SELECT repository, run_date, package, count(*) FILTER (state = 'closed') / count(*) AS rate FROM states GROUP BY ALL
), news AS (
  SELECT l.repository, l.run_date, l.package, bool_or(coalesce(length(n.body) >= 500, false)) AS news
  FROM listed l JOIN release_notes n
    ON n.repository = l.repository AND trim(n.package) = l.package AND n.published_at::DATE <= l.run_date
  WHERE n.fetch_error IS NULL GROUP BY ALL
), coverage AS (
  SELECT l.repository, l.run_date, l.package, max({'at': c.reported_at, 'id': c.report_id, 'fraction': c.fraction}).fraction AS fraction
  FROM listed l JOIN coverage_reports c
    ON c.repository = l.repository AND trim(c.package) = l.package AND c.reported_at::DATE <= l.run_date
  GROUP BY ALL
), cells AS (
  SELECT repository, run_date, package, news AS has_news, coalesce(total, 0)::BIGINT AS yearly_downloads, rate AS issue_close_rate,
    (run_date - last_day)::INT AS days_idle, CASE WHEN fraction BETWEEN 0 AND 1 THEN fraction END AS test_coverage
  FROM listed LEFT JOIN days USING (repository, run_date, package) LEFT JOIN rates USING (repository, run_date, package)
    LEFT JOIN news USING (repository, run_date, package) LEFT JOIN coverage USING (repository, run_date, package)
)
SELECT *, floor((1 - list_avg(list_filter([
    has_news::INT::DOUBLE, CASE WHEN yearly_downloads >= 0 THEN yearly_downloads / (yearly_downloads + 100.0) END,
    issue_close_rate, 1 - least(days_idle, 365) / 365.0, test_coverage], lambda s: s IS NOT NULL))) * 1e6 + 0.5) / 1e6 AS pkg_score
FROM cells
