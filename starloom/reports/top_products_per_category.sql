WITH figures AS (
    SELECT year(order_date)::INT AS year, category, product_code,
           coalesce(sum(line.total_amount), 0) AS revenue, coalesce(sum(quantity), 0) AS quantity,
           count(DISTINCT sale_order_id) AS order_count
    FROM wh_order_items line
    JOIN wh_sale_orders USING (sale_order_id)
    LEFT JOIN wh_products USING (product_code)
    WHERE product_code IS NOT NULL AND order_date BETWEEN DATE '2020-01-01' AND DATE '2030-12-31'
    GROUP BY ALL
)
SELECT year, category, (row_number() OVER best_first)::INT AS place, product_code, revenue,
       quantity, order_count
FROM figures
WINDOW best_first AS (PARTITION BY year, category ORDER BY round(revenue, 2) DESC, product_code)
QUALIFY place <= 10
