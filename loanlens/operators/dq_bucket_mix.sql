-- DPD bucket mix of the raw extract beside the target mix.
SELECT dpd_bucket, loan_count,
       CASE WHEN total = 0 THEN NULL ELSE ((2000 * loan_count::HUGEINT + total) // (2 * total::HUGEINT))::DOUBLE / 10 END AS share_pct,
       target_pct
FROM (
    SELECT t.dpd_bucket, t.target_pct,
           (SELECT count(*) FROM loan_book WHERE dpd BETWEEN t.lo AND t.hi) AS loan_count,
           (SELECT count(*) FROM loan_book) AS total
    FROM (VALUES ('Current', 0, 0, 55.0::DOUBLE), ('SMA-0', 1, 30, 20.0), ('SMA-1', 31, 60, 12.0),
                 ('SMA-2', 61, 90, 8.0), ('NPA', 91, 2147483647, 5.0)) t(dpd_bucket, lo, hi, target_pct)
)
