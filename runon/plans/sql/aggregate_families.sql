-- Opposite-strand counts of Pol III transcripts and transposon copies summed by family name.
WITH reg AS (
  SELECT row_number() OVER () AS rid, seqname AS chrom, start - 1 AS start, "end", strand,
         regexp_replace(regexp_replace(regexp_replace(regexp_replace(replace(attributes, '"', ''),
           '^.*gene_name (.*); transcript_type.*$', '\1'),
           '^.*transcript_id (.*); family_id.*$', '\1'),
           '(RNU6ATAC).*', '\1'),
           '(RNU6)-.*', '\1') AS family
  FROM annotation
  WHERE (feature = 'transcript' AND regexp_matches(attributes, 'transcript_type "polIII";'))
     OR source = 'te_track'
), r AS (
  SELECT sample, rname AS chrom, pos - 1 AS rs, pos - 1 + coalesce(list_sum(list_transform(regexp_extract_all(cigar, '(\d+)[MDN=X]', 1), lambda x: CAST(x AS BIGINT))), 0) AS re,
         CASE WHEN flag & 16 <> 0 THEN '-' ELSE '+' END AS rstrand
  FROM alignments WHERE flag & (4 | 512 | 1024) = 0 AND rname <> '*'
), s AS (SELECT DISTINCT sample FROM alignments),
per AS (
  SELECT reg.rid, reg.family, s.sample,
         count(r.chrom) FILTER (WHERE reg.strand IN ('+', '-') AND r.rstrand <> reg.strand
                                   OR reg.strand NOT IN ('+', '-')) AS count
  FROM reg CROSS JOIN s
  LEFT JOIN r ON r.sample = s.sample AND r.chrom = reg.chrom AND r.rs < reg."end" AND reg.start < r.re
  GROUP BY reg.rid, reg.family, s.sample
)
SELECT family, sample, sum(count) AS count FROM per GROUP BY family, sample
