SELECT repository, regexp_replace(package, '^\s+|\s+$', '', 'g') AS package, run_date, count(*)::BIGINT AS rows,
       list_sort(list(assessment_id)) AS assessment_ids
FROM assessment_runs GROUP BY 1, 2, 3 HAVING count(*) >= 2
