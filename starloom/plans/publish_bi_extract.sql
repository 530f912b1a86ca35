WITH orders AS (
    SELECT sale_order_id, total_amount,
           IF(order_date BETWEEN DATE '2020-01-01' AND DATE '2030-12-31', order_date, NULL) AS day
    FROM wh_sale_orders LEFT JOIN wh_customers USING (customer_code)
), exported AS (
    SELECT 'v_sales_analysis' AS view_name, sale_order_id, total_amount, day FROM orders
    UNION ALL
    SELECT 'v_item_analysis', sale_order_id, line.total_amount, day
    FROM wh_order_items line
    JOIN orders USING (sale_order_id)
    LEFT JOIN wh_products USING (product_code)
)
SELECT view_name, year(day)::INT AS year, month(day)::INT AS month, count(*) AS row_count,
       count(DISTINCT sale_order_id) AS order_count, sum(total_amount) AS total_amount
FROM exported
GROUP BY ALL
