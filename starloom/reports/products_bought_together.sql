WITH baskets AS (
    SELECT *, count(*) OVER (PARTITION BY product_code) AS orders
    FROM (SELECT DISTINCT sale_order_id, product_code FROM wh_order_items)
    WHERE sale_order_id IS NOT NULL AND product_code IS NOT NULL
)
SELECT a.product_code AS product_a, b.product_code AS product_b, count(*) AS pair_orders,
       a.orders AS orders_a, b.orders AS orders_b,
       count(*) * (SELECT count(DISTINCT sale_order_id) FROM baskets) / (a.orders * b.orders) AS lift
FROM baskets a
JOIN baskets b ON a.sale_order_id = b.sale_order_id AND a.product_code < b.product_code
GROUP BY a.product_code, b.product_code, a.orders, b.orders
HAVING count(*) >= 5
