-- Buckets between each loan's last current month and its first NPA month, equal neighbours once.
WITH months AS (
    SELECT loan_id, year_month, CASE WHEN dpd <= 0 THEN 'Current' WHEN dpd <= 30 THEN 'SMA-0' WHEN dpd <= 60 THEN 'SMA-1' WHEN dpd <= 90 THEN 'SMA-2' ELSE 'NPA' END AS bucket,
           min(year_month) FILTER (WHERE dpd >= 91) OVER (PARTITION BY loan_id) AS npa
    FROM staged_history
), route AS (
    SELECT * FROM (SELECT *, max(CASE WHEN bucket = 'Current' THEN year_month END) OVER (PARTITION BY loan_id) AS start FROM months WHERE year_month <= npa)
    WHERE start IS NULL OR year_month >= start
), paths AS (
    SELECT loan_id, string_agg(bucket, ' > ' ORDER BY year_month) FILTER (WHERE changed) AS path,
           datediff('month', (min(year_month) || '-01')::DATE, (max(year_month) || '-01')::DATE) AS n
    FROM (SELECT *, bucket IS DISTINCT FROM lag(bucket) OVER (PARTITION BY loan_id ORDER BY year_month) AS changed FROM route)
    GROUP BY loan_id
)
SELECT path, count(*) AS loans, round(100 * count(*)::DECIMAL(18,6) / sum(count(*)) OVER (), 1)::DOUBLE AS loans_pct,
       round(sum(n)::DECIMAL(18,6) / count(*), 1)::DOUBLE AS avg_months
FROM paths GROUP BY path
