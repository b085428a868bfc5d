-- Primary paired records both unmapped: one row per sample, read and mate.
WITH r AS (
  SELECT sample, qname, flag FROM alignments
  WHERE flag & 1 <> 0 AND flag & 4 <> 0 AND flag & (256 | 2048) = 0
), k AS (
  SELECT sample, qname FROM r GROUP BY sample, qname
  HAVING bool_or(flag & 64 <> 0) AND bool_or(flag & 128 <> 0)
)
SELECT sample, qname, 1 AS mate FROM k UNION ALL SELECT sample, qname, 2 AS mate FROM k
