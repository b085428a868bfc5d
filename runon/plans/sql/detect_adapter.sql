-- Per sample, reads containing each standard adapter and the commonest one.
WITH v AS (
  SELECT r.sample_accession AS sample, upper(f.seq) AS s,
         CASE WHEN regexp_matches(regexp_replace(regexp_extract(f.path, '([^/]+)$', 1), '\.fastq\.gz$', ''), '_[12]$')
              THEN CAST(right(regexp_replace(regexp_extract(f.path, '([^/]+)$', 1), '\.fastq\.gz$', ''), 1) AS INT) ELSE 0 END AS mate
  FROM fastq_reads f
  JOIN (SELECT DISTINCT trim(run) AS run, sample_accession FROM run_table) r
    ON r.run = regexp_replace(regexp_replace(regexp_extract(f.path, '([^/]+)$', 1), '\.fastq\.gz$', ''), '_[12]$', '')
  WHERE starts_with(f.header, '@') AND length(f.seq) > 0 AND regexp_full_match(f.seq, '[ACGTNacgtn]+')
    AND length(f.qual) = length(f.seq) AND regexp_full_match(f.qual, '[!-~]*')
), c AS (
  SELECT sample,
         count(*) FILTER (WHERE contains(s, 'AGATCGGAAGAGC')) AS n_illumina,
         count(*) FILTER (WHERE contains(s, 'CTGTCTCTTATA')) AS n_nextera,
         count(*) FILTER (WHERE contains(s, 'TGGAATTCTCGG')) AS n_small_rna
  FROM v WHERE mate IN (0, 1) GROUP BY sample
)
SELECT sample,
       CASE WHEN greatest(n_illumina, n_nextera, n_small_rna) = 0 THEN 'AGATCGGAAGAGC'
            WHEN n_illumina = greatest(n_illumina, n_nextera, n_small_rna) THEN 'AGATCGGAAGAGC'
            WHEN n_nextera = greatest(n_illumina, n_nextera, n_small_rna) THEN 'CTGTCTCTTATA'
            ELSE 'TGGAATTCTCGG' END AS adapter,
       n_illumina, n_nextera, n_small_rna
FROM c
