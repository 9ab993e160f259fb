-- Pairs of different non-empty ranges that share a number.
WITH r AS (SELECT DISTINCT lo, hi FROM seq_ranges WHERE lo < hi)
SELECT a.lo AS lo1, a.hi AS hi1, b.lo AS lo2, b.hi AS hi2,
       greatest(a.lo, b.lo) AS overlap_lo, least(a.hi, b.hi) AS overlap_hi
FROM r a JOIN r b ON (a.lo < b.lo OR (a.lo = b.lo AND a.hi < b.hi))
  AND greatest(a.lo, b.lo) < least(a.hi, b.hi)
