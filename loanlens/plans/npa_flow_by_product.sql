-- Per product and month, the share of SMA-2 loans that are NPA at the next observed month.
SELECT product_type, year_month, count(*) AS sma2_transitions, count(*) FILTER (WHERE current_bucket = 'NPA') AS to_npa,
       ((20000 * count(*) FILTER (WHERE current_bucket = 'NPA')::HUGEINT + count(*)) // (2 * count(*)::HUGEINT))::DOUBLE / 100 AS flow_rate_pct
FROM transitions WHERE prior_bucket = 'SMA-2'
GROUP BY product_type, year_month
