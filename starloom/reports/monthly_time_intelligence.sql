WITH monthly AS (
    SELECT category, year(order_date)::INT AS year, month(order_date)::INT AS month,
           coalesce(sum(line.total_amount), 0) AS revenue
    FROM wh_order_items line
    JOIN wh_sale_orders USING (sale_order_id)
    LEFT JOIN wh_products USING (product_code)
    WHERE order_date BETWEEN DATE '2020-01-01' AND DATE '2030-12-31'
    GROUP BY ALL
)
SELECT this.*,
       sum(this.revenue) OVER (PARTITION BY this.category, this.year ORDER BY this.month)
           AS ytd_revenue,
       earlier.revenue AS prior_year_revenue,
       this.revenue / nullif(earlier.revenue, 0) - 1 AS yoy_growth
FROM monthly this
LEFT JOIN monthly earlier
    ON earlier.category IS NOT DISTINCT FROM this.category
    AND earlier.year = this.year - 1
    AND earlier.month = this.month
