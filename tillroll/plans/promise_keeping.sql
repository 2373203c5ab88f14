SELECT year(d.order_date) || '-' || quarter(d.order_date) AS quarter, d.ship_mode,
       count(*) AS orders_cnt, count(p.promised_date) AS promised_orders_cnt,
       count(*) FILTER (WHERE d.ship_date <= p.promised_date) AS on_time_orders_cnt,
       count(*) FILTER (WHERE d.ship_date > p.promised_date) AS late_orders_cnt,
       CAST(((20000 * late_orders_cnt + orders_cnt) // (2 * orders_cnt)) / 100 AS DECIMAL(38,2)) AS pct_late
FROM store_delivery d
LEFT JOIN store_promises p USING (order_id)
GROUP BY 1, 2
