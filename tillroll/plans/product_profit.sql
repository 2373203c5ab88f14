WITH costed AS (
    SELECT c.product_id, p.product_nm, c.quantity, p.price * c.quantity * (1 - c.discount) AS paid,
           (SELECT s.unit_cost FROM store_costs s
            WHERE s.product_id = c.product_id AND s.valid_from <= d.order_date
            ORDER BY s.valid_from DESC, s.cost_id DESC LIMIT 1) * c.quantity AS spent
    FROM store_carts c
    JOIN store_products p USING (product_id)
    LEFT JOIN store_delivery d USING (order_id)
), total AS (
    SELECT product_id, product_nm, count(*) AS lines_cnt, count(paid + spent) AS costed_lines_cnt,
           CAST(sum(paid) FILTER (WHERE spent IS NOT NULL) AS DECIMAL(38,6)) AS revenue,
           CAST(sum(spent) FILTER (WHERE paid IS NOT NULL) AS DECIMAL(38,2)) AS cost
    FROM costed
    GROUP BY ALL
), whole AS (
    SELECT *, CAST(revenue - cost AS DECIMAL(38,6)) AS profit,
           CAST(profit * 1000000 AS HUGEINT) AS part, CAST(revenue * 1000000 AS HUGEINT) AS base
    FROM total
)
SELECT product_id, product_nm, lines_cnt, costed_lines_cnt, revenue, cost, profit,
       CAST(CASE WHEN base > 0 THEN CAST(sign(part) * ((20000 * abs(part) + base) // (2 * base)) AS DECIMAL(38,0)) / 100 END
            AS DECIMAL(38,2)) AS margin_pct
FROM whole
