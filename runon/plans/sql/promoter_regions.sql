-- Transcript start base widened by 250 both ways, clamped to [0, contig size].
WITH t AS (
  SELECT seqname AS chrom,
         CASE WHEN strand = '+' THEN start - 1 ELSE "end" - 1 END AS tss,
         regexp_extract(attributes, 'gene_id "([^"]*)"', 1) AS gene_id,
         regexp_extract(attributes, 'transcript_id "([^"]*)"', 1) AS transcript_id,
         strand
  FROM annotation
  WHERE feature = 'transcript' AND strand IN ('+', '-')
)
SELECT t.chrom,
       greatest(t.tss - 250, 0) AS start,
       CASE WHEN c.size IS NULL THEN t.tss + 251 ELSE least(t.tss + 251, c.size) END AS "end",
       t.gene_id, t.transcript_id, t.strand
FROM t LEFT JOIN chrom_sizes c ON c.chrom = t.chrom
