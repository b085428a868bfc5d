-- Blacklist intervals merged where they overlap or touch. A merged interval
-- starts at a start that no other interval reaches from the left.
WITH b AS (SELECT DISTINCT chrom, start, "end" FROM blacklist),
starts AS (
  SELECT DISTINCT a.chrom, a.start FROM b a
  WHERE NOT EXISTS (SELECT 1 FROM b x WHERE x.chrom = a.chrom AND x.start < a.start AND x."end" >= a.start)
),
grp AS (
  SELECT b.chrom, b."end",
         (SELECT max(s.start) FROM starts s WHERE s.chrom = b.chrom AND s.start <= b.start) AS g
  FROM b
)
SELECT chrom, g AS start, max("end") AS "end" FROM grp GROUP BY chrom, g
