-- Bodies of transcripts of at least 5,000 bases: 2,500 cut after the start, 500 before the end.
WITH t AS (
  SELECT seqname AS chrom, start - 1 AS s, "end" AS e,
         regexp_extract(attributes, 'gene_id "([^"]*)"', 1) AS gene_id,
         regexp_extract(attributes, 'transcript_id "([^"]*)"', 1) AS transcript_id,
         strand
  FROM annotation
  WHERE feature = 'transcript' AND strand IN ('+', '-')
)
SELECT chrom,
       CASE WHEN strand = '+' THEN s + 2500 ELSE s + 500 END AS start,
       CASE WHEN strand = '+' THEN e - 500 ELSE e - 2500 END AS "end",
       gene_id, transcript_id, strand
FROM t
WHERE e - s >= 5000
