WITH quarterly AS (
    SELECT year(order_date)::INT AS year, quarter(order_date)::INT AS quarter, employee_code,
           employee_name, count(*) AS order_count, count(DISTINCT customer_code) AS customer_count,
           coalesce(sum(total_amount), 0) AS total_amount,
           count(*) FILTER (status = 'Approved') / count(*) AS approved_share
    FROM wh_sale_orders LEFT JOIN wh_employees USING (employee_code)
    WHERE employee_code IS NOT NULL AND order_date BETWEEN DATE '2020-01-01' AND DATE '2030-12-31'
    GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY year, quarter ORDER BY round(total_amount, 2) DESC) AS sales_rank
FROM quarterly
