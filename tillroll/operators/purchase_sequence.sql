SELECT d.cust_id,
       CAST(row_number() OVER (
           PARTITION BY d.cust_id
           ORDER BY d.order_date NULLS LAST, c.order_id NULLS LAST, c.id NULLS LAST,
                    c.product_id NULLS LAST, c.quantity NULLS LAST, c.discount NULLS LAST
       ) AS INTEGER) AS line_seq,
       c.order_id, c.id, c.product_id, c.quantity, c.discount, d.order_date
FROM store_carts c
JOIN store_delivery d ON c.order_id = d.order_id
