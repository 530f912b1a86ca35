WITH orders AS (
    SELECT customer_code, order_date, total_amount,
           date_trunc('month', min(order_date) OVER (PARTITION BY customer_code))::DATE
               AS cohort_month
    FROM wh_sale_orders
    WHERE customer_code IS NOT NULL AND order_date BETWEEN DATE '2020-01-01' AND DATE '2030-12-31'
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_code) AS cohort_size FROM orders GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since,
       count(DISTINCT customer_code) AS active_customers, cohort_size,
       count(DISTINCT customer_code) / cohort_size AS retention,
       coalesce(sum(total_amount), 0) AS total_amount
FROM orders JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
