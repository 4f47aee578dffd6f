WITH runs AS (
  SELECT DISTINCT ON (repository, trim(package), run_date) repository, trim(package) AS package, run_date, version,
    list_transform(regexp_split_to_array(version, '[.-]'), lambda p: p::BIGINT) AS key
  FROM assessment_runs WHERE run_date IN (DATE '2025-02-12', DATE '2025-08-12') ORDER BY assessment_id
), upgraded AS (
  SELECT o.repository, o.package, o.version AS old_version, n.version AS new_version, o.key AS old_key, n.key AS new_key
  FROM runs o JOIN runs n ON o.repository = n.repository AND o.package = n.package AND o.run_date < n.run_date AND n.key > o.key
), notes AS (
  SELECT repository, trim(package) AS package, note_id, version, body, list_transform(regexp_split_to_array(version, '[.-]'), lambda p: p::BIGINT) AS key
  FROM release_notes WHERE fetch_error IS NULL
)
SELECT u.repository, u.package, old_version, new_version, note_id, n.version AS note_version, body
FROM upgraded u LEFT JOIN notes n ON n.repository = u.repository AND n.package = u.package AND n.key > u.old_key AND n.key <= u.new_key
