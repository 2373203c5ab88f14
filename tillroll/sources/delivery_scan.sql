SELECT order_id, cust_id, order_date, ship_date, ship_mode, state, city, zip_code
FROM store_delivery
