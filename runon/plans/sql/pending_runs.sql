-- Expected run files with no successful transfer, with attempts and the latest status.
WITH r AS (
  SELECT run, arg_min(sample_accession, row_order) AS sample_accession,
         upper(trim(arg_min(library_layout, row_order))) AS layout
  FROM run_table GROUP BY run
), m AS (
  SELECT run, sample_accession, 0 AS mate FROM r WHERE layout = 'SINGLE'
  UNION ALL SELECT run, sample_accession, 1 FROM r WHERE layout <> 'SINGLE'
  UNION ALL SELECT run, sample_accession, 2 FROM r WHERE layout <> 'SINGLE'
), log AS (SELECT DISTINCT * FROM transfer_log),
st AS (
  SELECT run, mate, count(DISTINCT event_id) AS attempts, bool_or(coalesce(exit_status = 0, false)) AS ok,
         arg_max(exit_status, (started_at, event_id)) AS last_exit_status
  FROM log GROUP BY run, mate
)
SELECT m.sample_accession, m.run, m.mate, coalesce(st.attempts, 0) AS attempts, st.last_exit_status
FROM m LEFT JOIN st ON st.run = m.run AND st.mate = m.mate
WHERE NOT coalesce(st.ok, false)
