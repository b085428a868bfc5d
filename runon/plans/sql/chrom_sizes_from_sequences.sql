-- Contig lengths from genome sequence chunks.
SELECT contig AS chrom, max("offset" + length(seq)) AS size
FROM ref_sequences WHERE path = 'ref/genome.fa' GROUP BY contig
