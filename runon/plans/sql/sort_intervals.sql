-- Genes ranked in natural chromosome order, then start, end, gene id and strand.
WITH g AS (
  SELECT seqname AS chrom, start - 1 AS start, "end",
         regexp_extract(attributes, 'gene_id "([^"]*)"', 1) AS gene_id, strand
  FROM annotation
  WHERE feature = 'gene' AND NOT starts_with(seqname, 'H')
)
SELECT chrom, start, "end", gene_id, strand,
       row_number() OVER (ORDER BY
         list_transform(regexp_extract_all(chrom, '(\d+|\D+)'),
                        lambda x: CASE WHEN regexp_matches(x, '^\d') THEN lpad(x, 20, '0') ELSE x END),
         chrom, start, "end", gene_id, strand) AS rank
FROM g
