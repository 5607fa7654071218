-- Product summary, daily demand, the gap-free panel and its split, over the CTE "clean".
price_counts AS (
    SELECT producto, valor_unitario, count(*) AS c FROM clean WHERE producto IS NOT NULL GROUP BY producto, valor_unitario
),
price_ranked AS (
    SELECT *, max(c) FILTER (WHERE valor_unitario IS NOT NULL) OVER (PARTITION BY producto) AS maxc FROM price_counts
),
product_summary AS (
    SELECT producto,
        min(valor_unitario) FILTER (WHERE valor_unitario IS NOT NULL AND c = maxc) AS valor_unitario_mas_frec,
        sum(c)::BIGINT AS apariciones
    FROM price_ranked GROUP BY producto
),
daily AS (
    SELECT producto, fecha, sum(cantidad) AS cantidad, avg(valor_unitario) AS valor_unitario,
        CASE WHEN sum(cantidad) > -1 THEN ln(1 + sum(cantidad)) END AS cantidad_log
    FROM clean WHERE producto IS NOT NULL GROUP BY producto, fecha
),
bounds AS (SELECT min(fecha) AS lo, max(fecha) AS hi FROM clean),
frequent AS (SELECT producto, apariciones, valor_unitario_mas_frec FROM product_summary WHERE apariciones > ${MORE_THAN}),
calendar AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS fecha FROM bounds),
panel AS (
    SELECT f.producto,
        coalesce(d.cantidad, 0.0) AS cantidad,
        coalesce(d.valor_unitario, f.valor_unitario_mas_frec) AS valor_unitario,
        g.fecha,
        ['Lunes', 'Martes', 'Miércoles', 'Jueves', 'Viernes', 'Sábado', 'Domingo'][isodow(g.fecha)] AS dia_semana,
        CASE WHEN month(g.fecha) IN (12, 1, 2) THEN 'verano' WHEN month(g.fecha) IN (3, 4, 5) THEN 'otoño'
             WHEN month(g.fecha) IN (6, 7, 8) THEN 'invierno' ELSE 'primavera' END AS estacion,
        coalesce(d.cantidad_log, 0.0) AS cantidad_log
    FROM frequent f CROSS JOIN calendar g
    LEFT JOIN daily d ON d.producto = f.producto AND d.fecha = g.fecha
),
split_panel AS (
    SELECT p.*, CASE WHEN p.fecha <= (SELECT hi FROM bounds) - INTERVAL 30 DAY THEN 'train' ELSE 'validation' END AS split
    FROM panel p
),
with_features AS (
    SELECT *,
        lag(cantidad) OVER w AS cantidad_lag_1,
        CASE WHEN count(cantidad) OVER w3 = 3 THEN avg(cantidad) OVER w3 END AS cantidad_rolling_mean_3,
        CASE WHEN count(cantidad) OVER w3 = 3 THEN stddev_samp(cantidad) OVER w3 END AS cantidad_rolling_std_3,
        lag(cantidad_log) OVER w AS cantidad_log_lag_1,
        CASE WHEN count(cantidad_log) OVER w3 = 3 THEN avg(cantidad_log) OVER w3 END AS cantidad_log_rolling_mean_3,
        CASE WHEN count(cantidad_log) OVER w3 = 3 THEN stddev_samp(cantidad_log) OVER w3 END AS cantidad_log_rolling_std_3
    FROM split_panel
    WINDOW w AS (PARTITION BY ${FEATURE_KEYS} ORDER BY fecha),
           w3 AS (PARTITION BY ${FEATURE_KEYS} ORDER BY fecha ROWS BETWEEN ${FRAME})
),
training_features AS (
    SELECT producto, cantidad, valor_unitario, fecha, dia_semana, estacion, cantidad_log,
        cantidad_lag_1, cantidad_rolling_mean_3, cantidad_rolling_std_3,
        cantidad_log_lag_1, cantidad_log_rolling_mean_3, cantidad_log_rolling_std_3, split
    FROM with_features
    WHERE producto IS NOT NULL AND cantidad IS NOT NULL AND valor_unitario IS NOT NULL AND fecha IS NOT NULL
      AND dia_semana IS NOT NULL AND estacion IS NOT NULL AND cantidad_log IS NOT NULL
      AND cantidad_lag_1 IS NOT NULL AND cantidad_rolling_mean_3 IS NOT NULL AND cantidad_rolling_std_3 IS NOT NULL
      AND cantidad_log_lag_1 IS NOT NULL AND cantidad_log_rolling_mean_3 IS NOT NULL AND cantidad_log_rolling_std_3 IS NOT NULL
)
