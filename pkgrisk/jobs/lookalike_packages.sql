WITH totals AS (
  SELECT package, coalesce(sum(count), 0)::BIGINT AS downloads FROM (SELECT DISTINCT trim(package) AS package FROM package_index)
  LEFT JOIN (SELECT DISTINCT download_id, trim(package) AS package, count FROM downloads WHERE count > 0) USING (package) GROUP BY package
)
SELECT a.package, b.package AS original, a.downloads AS package_downloads, b.downloads AS original_downloads
FROM totals a JOIN totals b ON b.downloads >= 100 * greatest(a.downloads, 1) AND a.package <> b.package
WHERE damerau_levenshtein(lower(a.package), lower(b.package)) <= 1
