-- Depth runs per sample from a per-base expansion, records touching the blacklist removed.
WITH r AS (
  SELECT sample, rname AS chrom, pos - 1 AS s, CAST(pos - 1 + coalesce(list_sum(list_transform(regexp_extract_all(cigar, '(\d+)[MDN=X]', 1), lambda x: CAST(x AS BIGINT))), 0) AS BIGINT) AS e
  FROM alignments WHERE flag & 4 = 0 AND rname <> '*'
), k AS (
  SELECT * FROM r WHERE NOT EXISTS (
    SELECT 1 FROM blacklist x WHERE x.chrom = r.chrom AND x.start < r.e AND r.s < x."end")
), b AS (SELECT sample, chrom, unnest(range(s, e)) AS p FROM k WHERE e > s),
d AS (SELECT sample, chrom, p, count(*) AS depth FROM b GROUP BY sample, chrom, p),
g AS (SELECT *, p - row_number() OVER (PARTITION BY sample, chrom, depth ORDER BY p) AS grp FROM d)
SELECT sample, chrom, min(p) AS start, max(p) + 1 AS "end", depth
FROM g GROUP BY sample, chrom, depth, grp
