WITH regions AS (
    SELECT IF(year(order_date) BETWEEN 2020 AND 2030, year(order_date), NULL)::INT AS year,
           province, account_type, count(*) AS row_count,
           count(DISTINCT customer_id) AS customer_count, sum(total_amount) AS total_amount
    FROM wh_sale_orders LEFT JOIN wh_customers USING (customer_code)
    GROUP BY ALL
)
SELECT *, total_amount / nullif(sum(total_amount) OVER (PARTITION BY year), 0) AS year_share
FROM regions
