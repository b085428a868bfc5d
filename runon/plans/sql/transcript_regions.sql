-- Transcripts as 0-based intervals with gene and transcript ids, every contig.
SELECT seqname AS chrom,
       start - 1 AS start,
       "end",
       regexp_extract(attributes, 'gene_id "([^"]*)"', 1) AS gene_id,
       regexp_extract(attributes, 'transcript_id "([^"]*)"', 1) AS transcript_id,
       strand
FROM annotation
WHERE feature = 'transcript'
