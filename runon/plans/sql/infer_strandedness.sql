-- Per sample, shares of informative primary reads on the gene's strand and opposite (plain range join).
WITH r AS (
  SELECT row_number() OVER () AS rid, sample, rname AS chrom, pos - 1 AS s, pos - 1 + coalesce(list_sum(list_transform(regexp_extract_all(cigar, '(\d+)[MDN=X]', 1), lambda x: CAST(x AS BIGINT))), 0) AS e,
         CASE WHEN (flag & 16 <> 0) <> (flag & 128 <> 0) THEN '-' ELSE '+' END AS strand
  FROM alignments
  WHERE flag & (4 | 256 | 512 | 1024 | 2048) = 0 AND mapq >= 30 AND rname <> '*'
), g AS (
  SELECT seqname AS chrom, start - 1 AS s, "end" AS e, strand FROM annotation
  WHERE feature = 'gene' AND NOT starts_with(seqname, 'H') AND strand IN ('+', '-')
), per_read AS (
  SELECT r.sample, r.rid, any_value(r.strand) AS strand, min(g.strand) AS lo, max(g.strand) AS hi
  FROM r JOIN g ON r.chrom = g.chrom AND r.s < g.e AND g.s < r.e
  GROUP BY r.sample, r.rid
), per_sample AS (
  SELECT sample, count(*) AS informative,
         count(*) FILTER (WHERE lo = hi AND lo = strand) AS same,
         count(*) FILTER (WHERE lo = hi AND lo <> strand) AS opp
  FROM per_read GROUP BY sample
), s AS (SELECT DISTINCT sample FROM alignments)
SELECT s.sample, coalesce(informative, 0) AS informative,
       CAST(same AS DOUBLE) / nullif(informative, 0) AS share_same,
       CAST(opp AS DOUBLE) / nullif(informative, 0) AS share_opposite,
       CASE WHEN CAST(opp AS DOUBLE) / nullif(informative, 0) > 0.70 THEN 'fr-firststrand'
            WHEN CAST(same AS DOUBLE) / nullif(informative, 0) > 0.70 THEN 'fr-secondstrand'
            ELSE 'fr-unstranded' END AS library_type
FROM s LEFT JOIN per_sample USING (sample)
