-- Raw body counts of the transcripts kept by the neighbour filter, transcript id dropped.
WITH kept AS (SELECT * FROM (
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
), act AS (
  SELECT chrom, start, "end", gene_id, transcript_id, strand, round(avg(rpm), 9) AS mean_rpm
  FROM rpm GROUP BY chrom, start, "end", gene_id, transcript_id, strand HAVING avg(rpm) > 1
), top AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY gene_id ORDER BY mean_rpm DESC,
              CASE WHEN strand = '+' THEN -start ELSE "end" END, transcript_id) AS rk FROM act) WHERE rk = 1
), bodies AS (
  SELECT regexp_extract(attributes, 'gene_id "([^"]*)"', 1) AS gene_id,
         regexp_extract(attributes, 'transcript_id "([^"]*)"', 1) AS transcript_id
  FROM annotation
  WHERE feature = 'transcript' AND strand IN ('+', '-') AND "end" - (start - 1) >= 5000
), selected AS (SELECT DISTINCT b.gene_id FROM bodies b JOIN top t ON t.transcript_id = b.transcript_id),
g AS (
  SELECT seqname AS chrom, start - 1 AS start, "end",
         regexp_extract(attributes, 'gene_id "([^"]*)"', 1) AS gene_id, CAST(NULL AS DOUBLE) AS score, strand
  FROM annotation WHERE feature = 'gene' AND NOT starts_with(seqname, 'H')
)
, unsel AS (SELECT * FROM g WHERE gene_id NOT IN (SELECT gene_id FROM selected)),
sel AS (
  SELECT DISTINCT b.chrom, b.start, b."end", b.gene_id, b.transcript_id, b.strand
  FROM (
    SELECT seqname AS chrom,
           CASE WHEN strand = '+' THEN start - 1 + 2500 ELSE start - 1 + 500 END AS start,
           CASE WHEN strand = '+' THEN "end" - 500 ELSE "end" - 2500 END AS "end",
           regexp_extract(attributes, 'gene_id "([^"]*)"', 1) AS gene_id,
           regexp_extract(attributes, 'transcript_id "([^"]*)"', 1) AS transcript_id, strand
    FROM annotation
    WHERE feature = 'transcript' AND strand IN ('+', '-') AND "end" - (start - 1) >= 5000
  ) b JOIN top t ON t.transcript_id = b.transcript_id
), wide AS (
  SELECT sel.*,
         greatest(CASE WHEN sel.strand = '+' THEN sel.start - 2500 ELSE sel.start - 500 END, 0) AS ws,
         CASE WHEN c.size IS NULL THEN CASE WHEN sel.strand = '+' THEN sel."end" + 500 ELSE sel."end" + 2500 END
              ELSE least(CASE WHEN sel.strand = '+' THEN sel."end" + 500 ELSE sel."end" + 2500 END, c.size) END AS we
  FROM sel LEFT JOIN chrom_sizes c ON c.chrom = sel.chrom
), d AS (
  SELECT w.chrom, w.start, w."end", w.gene_id, w.transcript_id, w.strand,
         min(CASE WHEN w.ws < u."end" AND u.start < w.we THEN 0
                  WHEN u.start >= w.we THEN u.start - w.we + 1
                  ELSE w.ws - u."end" + 1 END) AS nearest_distance
  FROM wide w LEFT JOIN unsel u ON u.chrom = w.chrom AND u.gene_id <> w.gene_id
  GROUP BY w.chrom, w.start, w."end", w.gene_id, w.transcript_id, w.strand
)
SELECT * FROM d WHERE nearest_distance IS NULL OR nearest_distance > 1000
)), bc AS (SELECT * FROM (
WITH t AS (
  SELECT seqname AS chrom, start - 1 AS ts, "end" AS te,
         regexp_extract(attributes, 'gene_id "([^"]*)"', 1) AS gene_id,
         regexp_extract(attributes, 'transcript_id "([^"]*)"', 1) AS transcript_id,
         strand
  FROM annotation WHERE feature = 'transcript' AND strand IN ('+', '-')
), reg AS (
  SELECT chrom,
         CASE WHEN strand = '+' THEN ts + 2500 ELSE ts + 500 END AS start,
         CASE WHEN strand = '+' THEN te - 500 ELSE te - 2500 END AS "end",
         gene_id, transcript_id, strand
  FROM t WHERE te - ts >= 5000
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
))
SELECT bc.chrom, bc.start, bc."end", bc.gene_id, bc.strand, bc.sample, bc.count
FROM bc WHERE bc.transcript_id IN (SELECT transcript_id FROM kept)
