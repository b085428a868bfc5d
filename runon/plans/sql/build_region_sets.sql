-- The five region sets of the workflow in one table, tagged by set.
WITH genes AS (SELECT * FROM (
SELECT seqname AS chrom,
       start - 1 AS start,
       "end",
       regexp_extract(attributes, 'gene_id "([^"]*)"', 1) AS gene_id,
       CAST(NULL AS DOUBLE) AS score,
       strand
FROM annotation
WHERE feature = 'gene' AND NOT starts_with(seqname, 'H')
)), longs AS (SELECT * FROM (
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
)), deserts AS (SELECT * FROM (
WITH g AS (
  SELECT seqname AS chrom, start - 1 AS start, "end",
         regexp_extract(attributes, 'gene_id "([^"]*)"', 1) AS gene_id, strand
  FROM annotation WHERE feature = 'gene' AND NOT starts_with(seqname, 'H')
), sides AS (
  SELECT a.chrom, a.start, a."end",
         CASE WHEN EXISTS (SELECT 1 FROM g b WHERE b.chrom = a.chrom AND b.gene_id <> a.gene_id
                                              AND b.start < a."end" AND a.start < b."end") THEN 0
              ELSE (SELECT min(b.start - a."end" + 1) FROM g b
                    WHERE b.chrom = a.chrom AND b.gene_id <> a.gene_id AND b.start >= a."end") END AS rd,
         CASE WHEN EXISTS (SELECT 1 FROM g b WHERE b.chrom = a.chrom AND b.gene_id <> a.gene_id
                                              AND b.start < a."end" AND a.start < b."end") THEN 0
              ELSE (SELECT min(a.start - b."end" + 1) FROM g b
                    WHERE b.chrom = a.chrom AND b.gene_id <> a.gene_id AND b."end" <= a.start) END AS ld
  FROM g a WHERE a.strand IN ('+', '-')
), raw AS (
  SELECT chrom, "end" + 10000 AS start, "end" + rd - 10000 AS "end" FROM sides WHERE rd > 1000000
  UNION ALL
  SELECT chrom, start - ld + 10000 AS start, start - 10000 AS "end" FROM sides WHERE ld > 1000000
), b AS (SELECT DISTINCT chrom, start, "end" FROM raw),
starts AS (
  SELECT DISTINCT a.chrom, a.start FROM b a
  WHERE NOT EXISTS (SELECT 1 FROM b x WHERE x.chrom = a.chrom AND x.start < a.start AND x."end" >= a.start)
), grp AS (
  SELECT b.chrom, b."end",
         (SELECT max(s.start) FROM starts s WHERE s.chrom = b.chrom AND s.start <= b.start) AS gs
  FROM b
)
SELECT chrom, gs AS start, max("end") AS "end" FROM grp GROUP BY chrom, gs
)), proms AS (SELECT * FROM (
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
)), bodies AS (SELECT * FROM (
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
))
SELECT 'genes' AS region_set, chrom, start, "end", gene_id, CAST(NULL AS VARCHAR) AS transcript_id, strand FROM genes
UNION ALL SELECT 'long_gene_ends', chrom, start, "end", gene_id, NULL, strand FROM longs
UNION ALL SELECT 'deserts', chrom, start, "end", NULL, NULL, NULL FROM deserts
UNION ALL SELECT 'promoters', chrom, start, "end", gene_id, transcript_id, strand FROM proms
UNION ALL SELECT 'bodies', chrom, start, "end", gene_id, transcript_id, strand FROM bodies
