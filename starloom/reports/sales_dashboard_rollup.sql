WITH orders AS (
    SELECT *, unnest(['all', 'year', 'quarter', 'month']) AS level,
           IF(order_date BETWEEN DATE '2020-01-01' AND DATE '2030-12-31', order_date, NULL) AS day
    FROM wh_sale_orders
)
SELECT level, status,
       IF(level != 'all', year(day), NULL)::INT AS year,
       IF(level IN ('quarter', 'month'), quarter(day), NULL)::INT AS quarter,
       IF(level = 'month', month(day), NULL)::INT AS month,
       count(*) AS order_count, count(DISTINCT customer_code) AS customer_count,
       sum(total_amount) AS total_amount, sum(total_discount) AS total_discount,
       sum(total_vat) AS total_vat, avg(total_amount) AS avg_amount
FROM orders
GROUP BY ALL
