-- Opposite-strand records per long-gene end and sample, zeros included (plain range join).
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
           AND r.rstrand <> regs.strand
GROUP BY regs.rid, regs.chrom, regs.start, regs."end", regs.gene_id, regs.strand, s.sample
