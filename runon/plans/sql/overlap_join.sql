-- Every mapped record paired with every gene it shares a base with (plain range join).
WITH r AS (
  SELECT sample, qname, flag, rname AS chrom, pos - 1 AS read_start,
         pos - 1 + coalesce(list_sum(list_transform(regexp_extract_all(cigar, '(\d+)[MDN=X]', 1), lambda x: CAST(x AS BIGINT))), 0) AS read_end,
         CASE WHEN flag & 16 <> 0 THEN '-' ELSE '+' END AS read_strand
  FROM alignments WHERE flag & 4 = 0 AND rname <> '*'
), g AS (
  SELECT seqname AS chrom, start - 1 AS gene_start, "end" AS gene_end,
         regexp_extract(attributes, 'gene_id "([^"]*)"', 1) AS gene_id, strand AS gene_strand
  FROM annotation WHERE feature = 'gene' AND NOT starts_with(seqname, 'H')
)
SELECT r.sample, r.qname, r.flag, r.chrom, r.read_start, r.read_end, r.read_strand,
       g.gene_id, g.gene_start, g.gene_end, g.gene_strand
FROM r JOIN g ON r.chrom = g.chrom AND r.read_start < g.gene_end AND g.gene_start < r.read_end
