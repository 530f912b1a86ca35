WITH shared AS (
    SELECT customer_code, count(*) AS customer_count
    FROM wh_customers
    WHERE customer_code IS NOT NULL
    GROUP BY customer_code
    HAVING count(*) > 1
), sales AS (
    SELECT customer_code, customer_count, count(sale_order_id) AS order_count,
           coalesce(sum(total_amount), 0) AS order_total
    FROM shared LEFT JOIN wh_sale_orders USING (customer_code)
    GROUP BY ALL
)
SELECT *, order_count * (customer_count - 1) AS surplus_rows,
       order_total * (customer_count - 1) AS surplus_amount
FROM sales
