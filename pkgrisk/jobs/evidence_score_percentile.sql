WITH rd AS (SELECT max(day) AS run_date FROM downloads),
universe AS (
  SELECT repository, package,
    first(version ORDER BY k DESC NULLS LAST, index_row_id) AS version
  FROM (SELECT repository, version, index_row_id,
               regexp_replace(package, '^\s+|\s+$', '', 'g') AS package,
               list_transform(string_split_regex(version, '[.\-]'), lambda x: TRY_CAST(x AS BIGINT)) AS k
        FROM package_index)
  GROUP BY repository, package),
news AS (
  SELECT repository, regexp_replace(package, '^\s+|\s+$', '', 'g') AS package,
         count(*) AS notes,
         count(*) FILTER (WHERE fetch_error IS NULL) AS fetched,
         bool_or(fetch_error IS NULL AND length(body) >= 500) AS long_note
  FROM release_notes
  WHERE published_at IS NOT NULL
    AND CAST(published_at AT TIME ZONE 'UTC' AS DATE) <= (SELECT run_date FROM rd)
  GROUP BY 1, 2),
dl AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY download_id) AS rn FROM downloads) WHERE rn = 1),
yearly AS (
  SELECT repository, regexp_replace(package, '^\s+|\s+$', '', 'g') AS package, sum(count) AS total
  FROM dl
  WHERE day <= (SELECT run_date FROM rd) AND (SELECT run_date FROM rd) - day < 365
  GROUP BY 1, 2),
issue AS (
  SELECT issue_id, any_value(repository) AS repository,
         any_value(regexp_replace(package, '^\s+|\s+$', '', 'g')) AS package,
         lower(regexp_replace(
           first(state ORDER BY updated_at DESC, event_id DESC)
             FILTER (WHERE state IS NOT NULL
                     AND CAST(updated_at AT TIME ZONE 'UTC' AS DATE) <= (SELECT run_date FROM rd)),
           '^\s+|\s+$', '', 'g')) AS state
  FROM (SELECT DISTINCT * FROM issues)
  WHERE CAST(opened_at AT TIME ZONE 'UTC' AS DATE) <= (SELECT run_date FROM rd)
  GROUP BY issue_id),
rates AS (
  SELECT repository, package, count(*) AS issues, count(*) FILTER (WHERE state = 'closed') AS closed
  FROM issue GROUP BY 1, 2),
idle AS (
  SELECT repository, regexp_replace(package, '^\s+|\s+$', '', 'g') AS package, max(day) AS last_day
  FROM downloads WHERE day <= (SELECT run_date FROM rd) GROUP BY 1, 2),
coverage AS (
  SELECT repository, package, fraction FROM (
    SELECT repository, regexp_replace(package, '^\s+|\s+$', '', 'g') AS package, fraction,
           row_number() OVER (PARTITION BY repository, regexp_replace(package, '^\s+|\s+$', '', 'g')
                              ORDER BY reported_at DESC, report_id DESC) AS rn
    FROM coverage_reports
    WHERE CAST(reported_at AT TIME ZONE 'UTC' AS DATE) <= (SELECT run_date FROM rd))
  WHERE rn = 1),
scores AS (
  SELECT u.repository, u.package, u.version, (SELECT run_date FROM rd) AS run_date,
    CASE WHEN n.notes IS NOT NULL AND n.fetched > 0
         THEN CASE WHEN coalesce(n.long_note, false) THEN 1.0 ELSE 0.0 END END AS has_news,
    CASE WHEN coalesce(y.total, 0) >= 0
         THEN coalesce(y.total, 0) / (coalesce(y.total, 0) + 100.0) END AS yearly_downloads,
    CASE WHEN r.issues IS NOT NULL THEN CAST(r.closed AS DOUBLE) / r.issues END AS issue_close_rate,
    CASE WHEN i.last_day IS NOT NULL AND (SELECT run_date FROM rd) - i.last_day >= 0
         THEN 1.0 - least((SELECT run_date FROM rd) - i.last_day, 365) / 365.0 END AS days_idle,
    CASE WHEN c.fraction IS NOT NULL AND NOT isnan(c.fraction) AND c.fraction >= 0 AND c.fraction <= 1
         THEN c.fraction END AS test_coverage
  FROM universe u
  LEFT JOIN news n USING (repository, package)
  LEFT JOIN yearly y USING (repository, package)
  LEFT JOIN rates r USING (repository, package)
  LEFT JOIN idle i USING (repository, package)
  LEFT JOIN coverage c USING (repository, package)),
probe AS (
  SELECT
    CASE WHEN bool_or(has_news IS NOT NULL) AND 'has_news' IN (SELECT metric FROM metric_catalog) THEN 1.0 ELSE 0.0 END AS w0,
    CASE WHEN bool_or(yearly_downloads IS NOT NULL) AND 'yearly_downloads' IN (SELECT metric FROM metric_catalog) THEN 1.0 ELSE 0.0 END AS w1,
    CASE WHEN bool_or(issue_close_rate IS NOT NULL) AND 'issue_close_rate' IN (SELECT metric FROM metric_catalog) THEN 1.0 ELSE 0.0 END AS w2,
    CASE WHEN bool_or(days_idle IS NOT NULL) AND 'days_idle' IN (SELECT metric FROM metric_catalog) THEN 1.0 ELSE 0.0 END AS w3,
    CASE WHEN bool_or(test_coverage IS NOT NULL) AND 'test_coverage' IN (SELECT metric FROM metric_catalog) THEN 1.0 ELSE 0.0 END AS w4
  FROM scores WHERE repository = 'public' AND package = 'datakit'),
sums AS (
  SELECT s.*,
    (CASE WHEN has_news IS NOT NULL THEN w0 * has_news ELSE 0 END)
    + (CASE WHEN yearly_downloads IS NOT NULL THEN w1 * yearly_downloads ELSE 0 END)
    + (CASE WHEN issue_close_rate IS NOT NULL THEN w2 * issue_close_rate ELSE 0 END)
    + (CASE WHEN days_idle IS NOT NULL THEN w3 * days_idle ELSE 0 END)
    + (CASE WHEN test_coverage IS NOT NULL THEN w4 * test_coverage ELSE 0 END) AS num,
    (CASE WHEN has_news IS NOT NULL THEN w0 ELSE 0 END)
    + (CASE WHEN yearly_downloads IS NOT NULL THEN w1 ELSE 0 END)
    + (CASE WHEN issue_close_rate IS NOT NULL THEN w2 ELSE 0 END)
    + (CASE WHEN days_idle IS NOT NULL THEN w3 ELSE 0 END)
    + (CASE WHEN test_coverage IS NOT NULL THEN w4 ELSE 0 END) AS den
  FROM scores s, probe),
scored AS (
  SELECT *, CASE WHEN den > 0 THEN floor((1.0 - num / den) * 1000000.0 + 0.5) / 1000000.0 END AS pkg_score
  FROM sums)
SELECT repository, package, version, run_date, pkg_score,
  has_news, yearly_downloads, issue_close_rate, days_idle, test_coverage,
  CASE WHEN pkg_score IS NOT NULL THEN 100.0 *
    (SELECT count(*) FROM scored o WHERE o.repository = p.repository AND o.pkg_score <= p.pkg_score)
    / (SELECT count(*) FROM scored o WHERE o.repository = p.repository AND o.pkg_score IS NOT NULL) END AS percentile
FROM scored p
