-- Mapped records sharing no base with any blacklist interval.
WITH r AS (
  SELECT sample, qname, flag, rname AS chrom, pos - 1 AS start, pos - 1 + coalesce(list_sum(list_transform(regexp_extract_all(cigar, '(\d+)[MDN=X]', 1), lambda x: CAST(x AS BIGINT))), 0) AS "end",
         CASE WHEN flag & 16 <> 0 THEN '-' ELSE '+' END AS strand
  FROM alignments WHERE flag & 4 = 0 AND rname <> '*'
)
SELECT * FROM r WHERE NOT EXISTS (
  SELECT 1 FROM blacklist x WHERE x.chrom = r.chrom AND x.start < r."end" AND r.start < x."end")
