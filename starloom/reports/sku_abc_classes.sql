WITH products AS (
    SELECT product_code, count(*) AS line_count, round(sum(total_amount), 2) AS revenue
    FROM wh_order_items
    WHERE product_code IS NOT NULL
    GROUP BY product_code
), cumulated AS (
    SELECT *, row_number() OVER best_first AS place, sum(revenue) OVER best_first AS so_far,
           sum(revenue) OVER () AS overall
    FROM products
    WHERE revenue > 0
    WINDOW best_first AS (ORDER BY revenue DESC, product_code)
)
SELECT product_code, line_count, revenue, place, so_far / overall AS cumulative_share,
       CASE WHEN 100 * (so_far - revenue) < 80 * overall THEN 'A'
            WHEN 100 * (so_far - revenue) < 95 * overall THEN 'B'
            ELSE 'C' END AS abc_class
FROM cumulated
