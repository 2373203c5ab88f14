SELECT c.id, c.order_id, c.product_id, c.quantity, c.discount,
       p.category, p.subcategory, p.product_nm, p.price,
       d.cust_id, d.order_date,
       CAST(p.price * c.quantity * (1 - c.discount) AS DECIMAL(38,6)) AS revenue
FROM store_carts c
JOIN store_products p ON c.product_id = p.product_id
LEFT JOIN store_delivery d ON c.order_id = d.order_id
