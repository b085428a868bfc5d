-- Per-sample mapping report computed template by template.
WITH a AS (
  SELECT *, TRY_CAST(regexp_extract(tags, '(^|\s)NH:i:(-?\d+)', 2) AS INTEGER) AS nh,
         flag & (256 | 2048) = 0 AS is_primary, flag & 4 = 0 AS is_mapped
  FROM alignments
), t AS (
  SELECT sample, qname,
         bool_or(is_primary AND is_mapped AND nh = 1) AS u,
         bool_or(is_primary AND is_mapped AND nh > 1) AS m,
         count(*) FILTER (WHERE is_primary) AS np,
         count(*) FILTER (WHERE is_primary AND NOT is_mapped) AS npu
  FROM a GROUP BY sample, qname
), s AS (
  SELECT sample,
         count(*) AS templates,
         count(*) FILTER (WHERE u) AS unique_templates,
         count(*) FILTER (WHERE m) AS multi_templates,
         count(*) FILTER (WHERE np > 0 AND np = npu) AS unmapped_templates
  FROM t GROUP BY sample
), f AS (
  SELECT sample, count(*) AS records,
         count(*) FILTER (WHERE flag & 256 <> 0) AS secondary_records,
         count(*) FILTER (WHERE flag & 1024 <> 0) AS duplicate_records,
         count(*) FILTER (WHERE flag & 512 <> 0) AS qcfail_records,
         CAST(count(*) FILTER (WHERE is_mapped AND rname = 'chrM') AS DOUBLE)
           / nullif(count(*) FILTER (WHERE is_mapped), 0) AS chrm_share
  FROM a GROUP BY sample
)
SELECT f.sample, records, templates, unique_templates, multi_templates, unmapped_templates,
       secondary_records, duplicate_records, qcfail_records, chrm_share
FROM f JOIN s USING (sample)
