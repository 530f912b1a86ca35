WITH orders AS (
    SELECT * FROM wh_sale_orders WHERE order_date BETWEEN DATE '2020-01-01' AND DATE '2030-12-31'
), days AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS date_key
    FROM orders
)
SELECT date_key, isodow(date_key)::INT AS iso_dw, week(date_key)::INT AS week_of_year,
       count(*) FILTER (order_date = date_key) AS order_count,
       coalesce(sum(total_amount) FILTER (order_date = date_key), 0) AS total_amount,
       coalesce(sum(total_amount) FILTER (order_date > date_key - 7), 0) AS amount_7d,
       coalesce(sum(total_amount), 0) AS amount_28d,
       count(DISTINCT customer_code) AS customers_28d
FROM days LEFT JOIN orders ON order_date BETWEEN date_key - 27 AND date_key
GROUP BY date_key
