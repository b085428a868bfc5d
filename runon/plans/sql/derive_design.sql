-- Condition and batch of each sample from its name by fixed deletions.
WITH s AS (SELECT DISTINCT sample FROM alignments),
c AS (
  SELECT sample,
         regexp_replace(regexp_replace(regexp_replace(regexp_replace(sample,
           '_[0-9]*$', ''), '_rep[0-9]*$', ''), '^[A-Z]{3}[0-9]+_', ''), '^[0-9]+_', '') AS condition
  FROM s
)
SELECT sample, condition, nullif(regexp_extract(condition, '[^_][A-Za-z0-9]+$', 0), '') AS batch FROM c
