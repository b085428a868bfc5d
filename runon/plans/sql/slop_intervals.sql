-- Gene bodies widened back to transcripts: 2,500 upstream and 500 downstream, clamped.
WITH t AS (
  SELECT seqname AS chrom, start - 1 AS s, "end" AS e,
         regexp_extract(attributes, 'gene_id "([^"]*)"', 1) AS gene_id,
         regexp_extract(attributes, 'transcript_id "([^"]*)"', 1) AS transcript_id,
         strand
  FROM annotation
  WHERE feature = 'transcript' AND strand IN ('+', '-') AND "end" - (start - 1) >= 5000
), body AS (
  SELECT chrom,
         CASE WHEN strand = '+' THEN s + 2500 ELSE s + 500 END AS bs,
         CASE WHEN strand = '+' THEN e - 500 ELSE e - 2500 END AS be,
         gene_id, transcript_id, strand
  FROM t
)
SELECT body.chrom,
       greatest(CASE WHEN strand = '+' THEN bs - 2500 ELSE bs - 500 END, 0) AS start,
       CASE WHEN c.size IS NULL THEN (CASE WHEN strand = '+' THEN be + 500 ELSE be + 2500 END)
            ELSE least(CASE WHEN strand = '+' THEN be + 500 ELSE be + 2500 END, c.size) END AS "end",
       gene_id, transcript_id, strand
FROM body LEFT JOIN chrom_sizes c ON c.chrom = body.chrom
