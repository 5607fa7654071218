-- Order history and per-line serving features as DuckDB CTEs.
history AS (
    SELECT od.id AS order_detail_id, o.order_date, p.product_name, od.quantity
    FROM order_details od
    JOIN customer_orders o ON od.order_id = o.id
    JOIN products p ON od.product_id = p.id
),
line_features AS (
    SELECT order_detail_id, order_date, product_name, quantity,
        lag(quantity) OVER w AS cantidad_lag_1,
        avg(quantity) OVER w3 AS cantidad_rolling_mean_3,
        coalesce(stddev_samp(quantity) OVER w3, 0.0) AS cantidad_rolling_std_3,
        row_number() OVER (PARTITION BY product_name ORDER BY order_date DESC NULLS FIRST, order_detail_id DESC) AS from_end
    FROM history
    WHERE product_name IS NOT NULL
    WINDOW w AS (PARTITION BY product_name ORDER BY order_date ASC NULLS LAST, order_detail_id),
           w3 AS (PARTITION BY product_name ORDER BY order_date ASC NULLS LAST, order_detail_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
),
daily_orders AS (
    SELECT product_name, CAST(order_date AS DATE) AS fecha, sum(quantity) AS cantidad, count(*)::BIGINT AS lineas
    FROM history
    WHERE product_name IS NOT NULL AND order_date IS NOT NULL
    GROUP BY product_name, CAST(order_date AS DATE)
)
