-- Requested ranges with no finished record of the same bounds.
SELECT DISTINCT lo, hi FROM seq_ranges s
WHERE NOT EXISTS (SELECT 1 FROM range_done d WHERE d.lo = s.lo AND d.hi = s.hi)
