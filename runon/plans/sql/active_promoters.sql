-- Promoter rows with mean RPM over samples strictly above 1.
WITH pc AS (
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
           AND r.rstrand <> regs.strand
GROUP BY regs.rid, regs.chrom, regs.start, regs."end", regs.gene_id, regs.transcript_id, regs.strand, s.sample
), rpm AS (
  SELECT *, CAST(count AS DOUBLE) / nullif(sum(count) OVER (PARTITION BY sample) / 1e6, 0) AS rpm FROM pc
)
SELECT chrom, start, "end", gene_id, transcript_id, strand, avg(rpm) AS mean_rpm
FROM rpm GROUP BY chrom, start, "end", gene_id, transcript_id, strand
HAVING avg(rpm) > 1
