-- Every record typed: interval when mapped, strand, mate, primary flag and NH.
SELECT sample, qname AS read_id,
       CASE WHEN flag & 64 <> 0 THEN 1 WHEN flag & 128 <> 0 THEN 2 ELSE 0 END AS mate,
       flag,
       CASE WHEN flag & 4 = 0 AND rname <> '*' THEN rname END AS chrom,
       CASE WHEN flag & 4 = 0 AND rname <> '*' THEN pos - 1 END AS start,
       CASE WHEN flag & 4 = 0 AND rname <> '*' THEN pos - 1 + coalesce(list_sum(list_transform(regexp_extract_all(cigar, '(\d+)[MDN=X]', 1), lambda x: CAST(x AS BIGINT))), 0) END AS "end",
       CASE WHEN flag & 16 <> 0 THEN '-' ELSE '+' END AS strand,
       mapq, cigar, flag & (256 | 2048) = 0 AS "primary",
       TRY_CAST(nullif(regexp_extract(tags, '(^|\s)NH:i:(-?\d+)', 2), '') AS INTEGER) AS nh
FROM alignments
