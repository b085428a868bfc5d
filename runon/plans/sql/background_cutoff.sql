-- Per sample, ten times the mean per-base density over gene deserts.
WITH dc AS (SELECT * FROM (
WITH reg AS (SELECT * FROM (
WITH g AS (
  SELECT seqname AS chrom, start - 1 AS start, "end",
         regexp_extract(attributes, 'gene_id "([^"]*)"', 1) AS gene_id, strand
  FROM annotation WHERE feature = 'gene' AND NOT starts_with(seqname, 'H')
), sides AS (
  SELECT a.chrom, a.start, a."end",
         CASE WHEN EXISTS (SELECT 1 FROM g b WHERE b.chrom = a.chrom AND b.gene_id <> a.gene_id
                                              AND b.start < a."end" AND a.start < b."end") THEN 0
              ELSE (SELECT min(b.start - a."end" + 1) FROM g b
                    WHERE b.chrom = a.chrom AND b.gene_id <> a.gene_id AND b.start >= a."end") END AS rd,
         CASE WHEN EXISTS (SELECT 1 FROM g b WHERE b.chrom = a.chrom AND b.gene_id <> a.gene_id
                                              AND b.start < a."end" AND a.start < b."end") THEN 0
              ELSE (SELECT min(a.start - b."end" + 1) FROM g b
                    WHERE b.chrom = a.chrom AND b.gene_id <> a.gene_id AND b."end" <= a.start) END AS ld
  FROM g a WHERE a.strand IN ('+', '-')
), raw AS (
  SELECT chrom, "end" + 10000 AS start, "end" + rd - 10000 AS "end" FROM sides WHERE rd > 1000000
  UNION ALL
  SELECT chrom, start - ld + 10000 AS start, start - 10000 AS "end" FROM sides WHERE ld > 1000000
), b AS (SELECT DISTINCT chrom, start, "end" FROM raw),
starts AS (
  SELECT DISTINCT a.chrom, a.start FROM b a
  WHERE NOT EXISTS (SELECT 1 FROM b x WHERE x.chrom = a.chrom AND x.start < a.start AND x."end" >= a.start)
), grp AS (
  SELECT b.chrom, b."end",
         (SELECT max(s.start) FROM starts s WHERE s.chrom = b.chrom AND s.start <= b.start) AS gs
  FROM b
)
SELECT chrom, gs AS start, max("end") AS "end" FROM grp GROUP BY chrom, gs
)), r AS (
  SELECT sample, rname AS chrom, pos - 1 AS rs,
         pos - 1 + coalesce(list_sum(list_transform(regexp_extract_all(cigar, '(\d+)[MDN=X]', 1), lambda x: CAST(x AS BIGINT))), 0) AS re
  FROM alignments WHERE flag & (4 | 512 | 1024) = 0 AND rname <> '*'
), s AS (SELECT DISTINCT sample FROM alignments)
SELECT reg.chrom, reg.start, reg."end", s.sample, count(r.chrom) AS count
FROM reg CROSS JOIN s
LEFT JOIN r ON r.sample = s.sample AND r.chrom = reg.chrom AND r.rs < reg."end" AND reg.start < r.re
GROUP BY reg.chrom, reg.start, reg."end", s.sample
)), s AS (SELECT DISTINCT sample FROM alignments),
cut AS (
  SELECT s.sample, avg(10.0 * dc.count / (dc."end" - dc.start)) AS cutoff
  FROM s LEFT JOIN dc ON dc.sample = s.sample AND dc."end" > dc.start
  GROUP BY s.sample
)
SELECT sample, cutoff FROM cut
