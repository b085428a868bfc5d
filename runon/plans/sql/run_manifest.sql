-- Candidate archive paths per run file in retry order.
WITH r AS (
  SELECT trim(run) AS run0, run, upper(trim(arg_min(library_layout, row_order))) AS layout
  FROM run_table GROUP BY run
), m AS (
  SELECT run, 0 AS mate FROM r WHERE layout = 'SINGLE'
  UNION ALL SELECT run, 1 FROM r WHERE layout <> 'SINGLE'
  UNION ALL SELECT run, 2 FROM r WHERE layout <> 'SINGLE'
), f AS (
  SELECT run, mate, CASE WHEN mate = 0 THEN run || '.fastq.gz' ELSE run || '_' || mate || '.fastq.gz' END AS file,
         substr(run, 1, 6) AS p
  FROM m
)
SELECT run, mate, 1 AS priority, '/vol1/fastq/' || p || '/00' || right(run, 1) || '/' || run || '/' || file AS path FROM f
UNION ALL
SELECT run, mate, 2, '/vol1/fastq/' || p || '/0' || right(run, 2) || '/' || run || '/' || file FROM f
UNION ALL
SELECT run, mate, 3, '/vol1/fastq/' || p || '/' || run || '/' || file FROM f
