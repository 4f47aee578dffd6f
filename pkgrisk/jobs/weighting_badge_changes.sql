WITH s AS (
  SELECT assessment_id, repository, run_date,
    CASE WHEN has_news.status = 'ok' AND has_news.value IS NOT NULL
         THEN CASE WHEN has_news.value THEN 1.0 ELSE 0.0 END END AS s0,
    CASE WHEN yearly_downloads.status = 'ok' AND yearly_downloads.value IS NOT NULL AND yearly_downloads.value >= 0
         THEN yearly_downloads.value / (yearly_downloads.value + 100.0) END AS s1,
    CASE WHEN issue_close_rate.status = 'ok' AND issue_close_rate.value IS NOT NULL AND NOT isnan(issue_close_rate.value)
              AND issue_close_rate.value >= 0 AND issue_close_rate.value <= 1
         THEN issue_close_rate.value END AS s2,
    CASE WHEN days_idle.status = 'ok' AND days_idle.value IS NOT NULL AND days_idle.value >= 0
         THEN 1.0 - least(days_idle.value, 365) / 365.0 END AS s3,
    CASE WHEN test_coverage.status = 'ok' AND test_coverage.value IS NOT NULL AND NOT isnan(test_coverage.value)
              AND test_coverage.value >= 0 AND test_coverage.value <= 1
         THEN test_coverage.value END AS s4
  FROM assessment_runs),
w AS (
  SELECT scheme,
    coalesce(max(weight) FILTER (WHERE metric = 'has_news'), 0.0) AS w0,
    coalesce(max(weight) FILTER (WHERE metric = 'yearly_downloads'), 0.0) AS w1,
    coalesce(max(weight) FILTER (WHERE metric = 'issue_close_rate'), 0.0) AS w2,
    coalesce(max(weight) FILTER (WHERE metric = 'days_idle'), 0.0) AS w3,
    coalesce(max(weight) FILTER (WHERE metric = 'test_coverage'), 0.0) AS w4
  FROM weight_schemes GROUP BY scheme),
sums AS (
  SELECT s.assessment_id, s.repository, s.run_date, w.scheme,
    (CASE WHEN s0 IS NOT NULL AND w0 > 0 THEN s0 * w0 ELSE 0.0 END)
    + (CASE WHEN s1 IS NOT NULL AND w1 > 0 THEN s1 * w1 ELSE 0.0 END)
    + (CASE WHEN s2 IS NOT NULL AND w2 > 0 THEN s2 * w2 ELSE 0.0 END)
    + (CASE WHEN s3 IS NOT NULL AND w3 > 0 THEN s3 * w3 ELSE 0.0 END)
    + (CASE WHEN s4 IS NOT NULL AND w4 > 0 THEN s4 * w4 ELSE 0.0 END) AS num,
    (CASE WHEN s0 IS NOT NULL AND w0 > 0 THEN w0 ELSE 0.0 END)
    + (CASE WHEN s1 IS NOT NULL AND w1 > 0 THEN w1 ELSE 0.0 END)
    + (CASE WHEN s2 IS NOT NULL AND w2 > 0 THEN w2 ELSE 0.0 END)
    + (CASE WHEN s3 IS NOT NULL AND w3 > 0 THEN w3 ELSE 0.0 END)
    + (CASE WHEN s4 IS NOT NULL AND w4 > 0 THEN w4 ELSE 0.0 END) AS den
  FROM s CROSS JOIN w),
scores AS (
  SELECT assessment_id, repository, run_date, scheme,
    CASE WHEN den > 0 THEN floor((1.0 - num / den) * 1000000.0 + 0.5) / 1000000.0 END AS score
  FROM sums),
with_base AS (
  SELECT sc.*, u.score AS base FROM scores sc
  JOIN (SELECT assessment_id, score FROM scores WHERE scheme = 'uniform') u USING (assessment_id)),
badges AS (
  SELECT repository, run_date, scheme,
    CASE WHEN score IS NULL THEN 'unknown' WHEN score < 0.3 THEN 'low' WHEN score < 0.6 THEN 'medium' ELSE 'high' END AS b,
    CASE WHEN base IS NULL THEN 'unknown' WHEN base < 0.3 THEN 'low' WHEN base < 0.6 THEN 'medium' ELSE 'high' END AS b0
  FROM with_base),
ranked AS (
  SELECT *,
    CASE b WHEN 'low' THEN 1 WHEN 'medium' THEN 2 WHEN 'high' THEN 3 END AS r,
    CASE b0 WHEN 'low' THEN 1 WHEN 'medium' THEN 2 WHEN 'high' THEN 3 END AS r0
  FROM badges)
SELECT repository, run_date, scheme,
  count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE b <> b0)::BIGINT AS changed,
  count(*) FILTER (WHERE r > r0)::BIGINT AS riskier,
  count(*) FILTER (WHERE r < r0)::BIGINT AS safer
FROM ranked GROUP BY repository, run_date, scheme
