-- Far ends of genes of at least 100 kb, beyond 60 kb (10 minutes x 6 kb) and 10 kb margins.
WITH g AS (
  SELECT seqname AS chrom, start - 1 AS s, "end" AS e,
         regexp_extract(attributes, 'gene_id "([^"]*)"', 1) AS gene_id, strand
  FROM annotation
  WHERE feature = 'gene' AND NOT starts_with(seqname, 'H') AND strand IN ('+', '-')
), x AS (
  SELECT chrom,
         CASE WHEN strand = '+' THEN s + 60000 + 10000 ELSE s + 10000 END AS start,
         CASE WHEN strand = '+' THEN e - 10000 ELSE e - 60000 - 10000 END AS "end",
         gene_id, CAST(NULL AS DOUBLE) AS score, strand
  FROM g WHERE e - s >= 100000
)
SELECT * FROM x WHERE "end" > start
