-- Mean valuation per state over all customers, buyers or not.
SELECT state,
       CAST(count(valuation) AS BIGINT) AS customer_count,
       CAST(sum(valuation) AS DECIMAL(38,2)) AS valuation_sum,
       CASE WHEN count(valuation) > 0 THEN CAST(sum(valuation) AS DOUBLE) / count(valuation) END AS avg_valuation
FROM shopper
WHERE state IS NOT NULL
GROUP BY state
