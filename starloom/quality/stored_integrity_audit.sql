WITH judged(rule, value, holds) AS (
    SELECT 'order_date', order_date::VARCHAR,
           order_date BETWEEN DATE '2020-01-01' AND DATE '2030-12-31'
    FROM wh_sale_orders
    UNION ALL
    SELECT 'order_employee', employee_code, employee_code IN (SELECT employee_code FROM wh_employees)
    FROM wh_sale_orders
    UNION ALL
    SELECT 'order_customer', customer_code, customer_code IN (SELECT customer_code FROM wh_customers)
    FROM wh_sale_orders
    UNION ALL
    SELECT 'line_order', sale_order_id, sale_order_id IN (SELECT sale_order_id FROM wh_sale_orders)
    FROM wh_order_items
    UNION ALL
    SELECT 'line_product', product_code, product_code IN (SELECT product_code FROM wh_products)
    FROM wh_order_items
    UNION ALL
    SELECT 'product_code_unique', product_code, count(*) OVER (PARTITION BY product_code) = 1
    FROM wh_products
    UNION ALL
    SELECT 'customer_code_unique', customer_code, count(*) OVER (PARTITION BY customer_code) = 1
    FROM wh_customers
), rules(rule) AS (
    VALUES ('order_date'), ('order_employee'), ('order_customer'), ('line_order'),
           ('line_product'), ('product_code_unique'), ('customer_code_unique')
)
SELECT rules.rule, count(value) AS checked_rows, count(judged.rule) - count(value) AS null_rows,
       count(value) FILTER (holds IS NOT TRUE) AS violating_rows,
       count(DISTINCT value) FILTER (holds IS NOT TRUE) AS violating_values
FROM rules LEFT JOIN judged ON judged.rule = rules.rule
GROUP BY rules.rule
