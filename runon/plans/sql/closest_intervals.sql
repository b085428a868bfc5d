-- Nearest other gene of every gene by comparing all genes of a chromosome; ties kept.
WITH g AS (
  SELECT seqname AS chrom, start - 1 AS start, "end",
         regexp_extract(attributes, 'gene_id "([^"]*)"', 1) AS gene_id, strand
  FROM annotation WHERE feature = 'gene' AND NOT starts_with(seqname, 'H')
), a AS (SELECT DISTINCT * FROM g),
p AS (
  SELECT a.chrom, a.start, a."end", a.gene_id, a.strand,
         b.gene_id AS other_gene_id, b.start AS other_start, b."end" AS other_end,
         CASE WHEN a.start < b."end" AND b.start < a."end" THEN 0
              WHEN b.start >= a."end" THEN b.start - a."end" + 1
              ELSE a.start - b."end" + 1 END AS d,
         CASE WHEN a.start < b."end" AND b.start < a."end" THEN NULL
              ELSE b."end" <= a.start END AS is_left
  FROM a JOIN g b ON a.chrom = b.chrom AND a.gene_id <> b.gene_id
), best AS (
  SELECT *, min(d) OVER (PARTITION BY chrom, start, "end", gene_id, strand) AS m FROM p
), pick AS (
  SELECT chrom, start, "end", gene_id, strand, other_gene_id, other_start, other_end,
         CASE WHEN d = 0 THEN 0
              WHEN (strand = '-' AND NOT is_left) OR (strand <> '-' AND is_left) THEN -d
              ELSE d END AS distance
  FROM best WHERE d = m
)
SELECT g.chrom, g.start, g."end", g.gene_id, g.strand,
       pick.other_gene_id, pick.other_start, pick.other_end, pick.distance
FROM g LEFT JOIN pick
  ON g.chrom = pick.chrom AND g.start = pick.start AND g."end" = pick."end"
 AND g.gene_id = pick.gene_id AND g.strand = pick.strand
