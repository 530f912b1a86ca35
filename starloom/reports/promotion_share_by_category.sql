WITH figures AS (
    SELECT category,
           IF(year(order_date) BETWEEN 2020 AND 2030, year(order_date), NULL)::INT AS year,
           IF(year(order_date) BETWEEN 2020 AND 2030, quarter(order_date), NULL)::INT AS quarter,
           count(*) AS line_count, count(*) FILTER (is_promotion) AS promotion_lines,
           coalesce(sum(quantity), 0) AS quantity,
           coalesce(sum(quantity) FILTER (is_promotion), 0) AS promotion_quantity,
           coalesce(sum(quantity * unit_price), 0) AS gross_amount,
           coalesce(sum(discount_amount), 0) AS discount_amount
    FROM wh_order_items
    JOIN wh_sale_orders USING (sale_order_id)
    LEFT JOIN wh_products USING (product_code)
    GROUP BY ALL
)
SELECT *, discount_amount / nullif(gross_amount, 0) AS discount_rate
FROM figures
