-- Windows near the start of genes longer than 2,500 bases.
WITH g AS (
  SELECT seqname AS chrom, start - 1 AS s, "end" AS e,
         regexp_extract(attributes, 'gene_id "([^"]*)"', 1) AS gene_id, strand
  FROM annotation
  WHERE feature = 'gene' AND NOT starts_with(seqname, 'H') AND strand IN ('+', '-')
)
SELECT chrom,
       CASE WHEN strand = '+' THEN s + 1000 ELSE greatest(e - 24000, s + 1000) END AS start,
       CASE WHEN strand = '+' THEN least(s + 24000, e - 1000) ELSE e - 1000 END AS "end",
       gene_id, CAST(NULL AS DOUBLE) AS score, strand
FROM g WHERE e - s > 2500
