-- Samples and mates present as FASTQ files; the top-level file wins over fastq/other/.
WITH f AS (
  SELECT DISTINCT path, regexp_replace(regexp_extract(path, '([^/]+)$', 1), '\.fastq\.gz$', '') AS base,
         regexp_matches(path, '^fastq/[^/]+$') AS top
  FROM fastq_reads
), p AS (
  SELECT path, top,
         CASE WHEN regexp_matches(base, '_R?[12]$') THEN regexp_replace(base, '_R?[12]$', '') ELSE base END AS sample,
         CASE WHEN regexp_matches(base, '_R?[12]$') THEN CAST(right(base, 1) AS INT) ELSE 0 END AS mate
  FROM f
)
SELECT sample, mate, arg_max(path, (top, path)) AS path,
       any_value(sel) AS selected
FROM p JOIN (SELECT sample AS s2, bool_or(top) AS sel FROM p GROUP BY sample) x ON x.s2 = p.sample
GROUP BY sample, mate
