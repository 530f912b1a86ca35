WITH gaps AS (
    SELECT sale_order_id, count(order_item_id) AS line_count,
           round(coalesce(o.total_amount, 0) - coalesce(sum(l.total_amount), 0), 2) AS total_gap,
           round(coalesce(total_discount, 0) - coalesce(sum(discount_amount), 0), 2) AS discount_gap,
           round(coalesce(total_vat, 0) - coalesce(sum(tax_amount), 0), 2) AS vat_gap
    FROM wh_sale_orders o LEFT JOIN wh_order_items l USING (sale_order_id)
    GROUP BY sale_order_id, o.total_amount, total_discount, total_vat
)
SELECT *
FROM gaps
WHERE line_count = 0 OR abs(total_gap) >= 1 OR abs(discount_gap) >= 1 OR abs(vat_gap) >= 1
