-- The four region sets counted per region row and sample, with the strand rule of the
-- library type inferred for the first sample in byte order (deserts count both strands).
WITH st AS (SELECT * FROM (
WITH r AS (
  SELECT row_number() OVER () AS rid, sample, rname AS chrom, pos - 1 AS s, pos - 1 + coalesce(list_sum(list_transform(regexp_extract_all(cigar, '(\d+)[MDN=X]', 1), lambda x: CAST(x AS BIGINT))), 0) AS e,
         CASE WHEN (flag & 16 <> 0) <> (flag & 128 <> 0) THEN '-' ELSE '+' END AS strand
  FROM alignments
  WHERE flag & (4 | 256 | 512 | 1024 | 2048) = 0 AND mapq >= 30 AND rname <> '*'
), g AS (
  SELECT seqname AS chrom, start - 1 AS s, "end" AS e, strand FROM annotation
  WHERE feature = 'gene' AND NOT starts_with(seqname, 'H') AND strand IN ('+', '-')
), per_read AS (
  SELECT r.sample, r.rid, any_value(r.strand) AS strand, min(g.strand) AS lo, max(g.strand) AS hi
  FROM r JOIN g ON r.chrom = g.chrom AND r.s < g.e AND g.s < r.e
  GROUP BY r.sample, r.rid
), per_sample AS (
  SELECT sample, count(*) AS informative,
         count(*) FILTER (WHERE lo = hi AND lo = strand) AS same,
         count(*) FILTER (WHERE lo = hi AND lo <> strand) AS opp
  FROM per_read GROUP BY sample
), s AS (SELECT DISTINCT sample FROM alignments)
SELECT s.sample, coalesce(informative, 0) AS informative,
       CAST(same AS DOUBLE) / nullif(informative, 0) AS share_same,
       CAST(opp AS DOUBLE) / nullif(informative, 0) AS share_opposite,
       CASE WHEN CAST(opp AS DOUBLE) / nullif(informative, 0) > 0.70 THEN 'fr-firststrand'
            WHEN CAST(same AS DOUBLE) / nullif(informative, 0) > 0.70 THEN 'fr-secondstrand'
            ELSE 'fr-unstranded' END AS library_type
FROM s LEFT JOIN per_sample USING (sample)
)), lib AS (SELECT library_type AS lib FROM st ORDER BY sample LIMIT 1),
p AS (SELECT * FROM (
WITH t AS (
  SELECT seqname AS chrom, start - 1 AS ts, "end" AS te,
         regexp_extract(attributes, 'gene_id "([^"]*)"', 1) AS gene_id,
         regexp_extract(attributes, 'transcript_id "([^"]*)"', 1) AS transcript_id,
         strand
  FROM annotation WHERE feature = 'transcript' AND strand IN ('+', '-')
), reg AS (
  SELECT t.chrom,
         greatest(CASE WHEN strand = '+' THEN ts ELSE te - 1 END - 250, 0) AS start,
         CASE WHEN c.size IS NULL THEN CASE WHEN strand = '+' THEN ts ELSE te - 1 END + 251
              ELSE least(CASE WHEN strand = '+' THEN ts ELSE te - 1 END + 251, c.size) END AS "end",
         gene_id, transcript_id, strand
  FROM t LEFT JOIN chrom_sizes c ON c.chrom = t.chrom
), r AS (
  SELECT sample, rname AS chrom, pos - 1 AS rs,
         pos - 1 + coalesce(list_sum(list_transform(regexp_extract_all(cigar, '(\d+)[MDN=X]', 1), lambda x: CAST(x AS BIGINT))), 0) AS re,
         CASE WHEN flag & 16 <> 0 THEN '-' ELSE '+' END AS rstrand
  FROM alignments WHERE flag & (4 | 512 | 1024) = 0 AND rname <> '*'
), s AS (SELECT DISTINCT sample FROM alignments), regs AS (SELECT *, row_number() OVER () AS rid FROM reg)
SELECT regs.chrom, regs.start, regs."end", regs.gene_id, regs.transcript_id, regs.strand, s.sample, count(r.chrom) AS count
FROM regs AS regs CROSS JOIN s
LEFT JOIN r ON r.sample = s.sample AND r.chrom = regs.chrom AND r.rs < regs."end" AND regs.start < r.re
           AND CASE (SELECT lib FROM lib)
               WHEN 'fr-firststrand' THEN r.rstrand <> regs.strand
               WHEN 'fr-secondstrand' THEN r.rstrand = regs.strand
               ELSE TRUE END
GROUP BY regs.rid, regs.chrom, regs.start, regs."end", regs.gene_id, regs.transcript_id, regs.strand, s.sample
)), b AS (SELECT * FROM (
WITH t AS (
  SELECT seqname AS chrom, start - 1 AS ts, "end" AS te,
         regexp_extract(attributes, 'gene_id "([^"]*)"', 1) AS gene_id,
         regexp_extract(attributes, 'transcript_id "([^"]*)"', 1) AS transcript_id,
         strand
  FROM annotation WHERE feature = 'transcript' AND strand IN ('+', '-')
), reg AS (
  SELECT chrom,
         CASE WHEN strand = '+' THEN ts + 2500 ELSE ts + 500 END AS start,
         CASE WHEN strand = '+' THEN te - 500 ELSE te - 2500 END AS "end",
         gene_id, transcript_id, strand
  FROM t WHERE te - ts >= 5000
), r AS (
  SELECT sample, rname AS chrom, pos - 1 AS rs,
         pos - 1 + coalesce(list_sum(list_transform(regexp_extract_all(cigar, '(\d+)[MDN=X]', 1), lambda x: CAST(x AS BIGINT))), 0) AS re,
         CASE WHEN flag & 16 <> 0 THEN '-' ELSE '+' END AS rstrand
  FROM alignments WHERE flag & (4 | 512 | 1024) = 0 AND rname <> '*'
), s AS (SELECT DISTINCT sample FROM alignments), regs AS (SELECT *, row_number() OVER () AS rid FROM reg)
SELECT regs.chrom, regs.start, regs."end", regs.gene_id, regs.transcript_id, regs.strand, s.sample, count(r.chrom) AS count
FROM regs AS regs CROSS JOIN s
LEFT JOIN r ON r.sample = s.sample AND r.chrom = regs.chrom AND r.rs < regs."end" AND regs.start < r.re
           AND CASE (SELECT lib FROM lib)
               WHEN 'fr-firststrand' THEN r.rstrand <> regs.strand
               WHEN 'fr-secondstrand' THEN r.rstrand = regs.strand
               ELSE TRUE END
GROUP BY regs.rid, regs.chrom, regs.start, regs."end", regs.gene_id, regs.transcript_id, regs.strand, s.sample
)), l AS (SELECT * FROM (
WITH g AS (
  SELECT seqname AS chrom, start - 1 AS gs, "end" AS ge,
         regexp_extract(attributes, 'gene_id "([^"]*)"', 1) AS gene_id, strand
  FROM annotation
  WHERE feature = 'gene' AND NOT starts_with(seqname, 'H') AND strand IN ('+', '-')
), reg0 AS (
  SELECT chrom,
         CASE WHEN strand = '+' THEN gs + 70000 ELSE gs + 10000 END AS start,
         CASE WHEN strand = '+' THEN ge - 10000 ELSE ge - 70000 END AS "end",
         gene_id, strand
  FROM g WHERE ge - gs >= 100000
), reg AS (SELECT * FROM reg0 WHERE "end" > start), r AS (
  SELECT sample, rname AS chrom, pos - 1 AS rs,
         pos - 1 + coalesce(list_sum(list_transform(regexp_extract_all(cigar, '(\d+)[MDN=X]', 1), lambda x: CAST(x AS BIGINT))), 0) AS re,
         CASE WHEN flag & 16 <> 0 THEN '-' ELSE '+' END AS rstrand
  FROM alignments WHERE flag & (4 | 512 | 1024) = 0 AND rname <> '*'
), s AS (SELECT DISTINCT sample FROM alignments), regs AS (SELECT *, row_number() OVER () AS rid FROM reg)
SELECT regs.chrom, regs.start, regs."end", regs.gene_id, regs.strand, s.sample, count(r.chrom) AS count
FROM regs AS regs CROSS JOIN s
LEFT JOIN r ON r.sample = s.sample AND r.chrom = regs.chrom AND r.rs < regs."end" AND regs.start < r.re
           AND CASE (SELECT lib FROM lib)
               WHEN 'fr-firststrand' THEN r.rstrand <> regs.strand
               WHEN 'fr-secondstrand' THEN r.rstrand = regs.strand
               ELSE TRUE END
GROUP BY regs.rid, regs.chrom, regs.start, regs."end", regs.gene_id, regs.strand, s.sample
)), d AS (SELECT * FROM (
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
))
SELECT 'long_gene_ends' AS region_set, chrom, start, "end", gene_id, CAST(NULL AS VARCHAR) AS transcript_id, strand, sample, count FROM l
UNION ALL SELECT 'deserts', chrom, start, "end", NULL, NULL, NULL, sample, count FROM d
UNION ALL SELECT 'promoters', chrom, start, "end", gene_id, transcript_id, strand, sample, count FROM p
UNION ALL SELECT 'bodies', chrom, start, "end", gene_id, transcript_id, strand, sample, count FROM b
