-- Genes as 0-based BED6; contigs whose name starts with H are dropped.
SELECT seqname AS chrom,
       start - 1 AS start,
       "end",
       regexp_extract(attributes, 'gene_id "([^"]*)"', 1) AS gene_id,
       CAST(NULL AS DOUBLE) AS score,
       strand
FROM annotation
WHERE feature = 'gene' AND NOT starts_with(seqname, 'H')
