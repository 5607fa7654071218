-- Cleaning stages of the raw sales export as DuckDB CTEs (no leading WITH).
-- ${WS} is the white-space class, ${NUM} the decimal-number grammar, ${PACK} the pack pattern.
raw_text AS (
    SELECT
        line_id, producto, cant, unidad,
        replace(valor_unitario, ',', '.') AS _price_text,
        replace(regexp_replace(entrega_emision_gre, '^${WS}+|${WS}+$', '', 'g'), '"', '') AS _date_text,
        row_number() OVER (
            PARTITION BY line_id, producto, cant, unidad, valor_unitario, entrega_emision_gre, serie_gre, observacion
        ) AS copy_number
    FROM ventas_raw
),
typed AS (
    SELECT
        line_id, producto, cant, unidad,
        CASE WHEN regexp_matches(_price_text, '^${WS}*${NUM}${WS}*$')
             THEN try_cast(regexp_extract(_price_text, '^${WS}*(${NUM})${WS}*$', 1) AS DOUBLE) END AS valor_unitario,
        CASE
            WHEN regexp_matches(_date_text, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN try_strptime(
                regexp_extract(_date_text, '^[0-9]{1,2}/[0-9]{1,2}/([0-9]{4})$', 1) || '-'
                || lpad(regexp_extract(_date_text, '^([0-9]{1,2})/', 1), 2, '0') || '-'
                || lpad(regexp_extract(_date_text, '^[0-9]{1,2}/([0-9]{1,2})/', 1), 2, '0'), '%Y-%m-%d')::DATE
            WHEN regexp_matches(_date_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(_date_text, '%Y-%m-%d')::DATE
        END AS fecha,
        copy_number
    FROM raw_text
),
tagged AS (
    SELECT *,
        CASE
            WHEN producto IS NULL OR producto = '' OR cant IS NULL OR cant = '' OR unidad IS NULL OR unidad = ''
                 OR valor_unitario IS NULL OR fecha IS NULL THEN 'incomplete'
            WHEN NOT regexp_matches(cant, '^${WS}*${NUM}${WS}*$') THEN 'quantity_not_numeric'
        END AS stage_row,
        CASE WHEN regexp_matches(cant, '^${WS}*${NUM}${WS}*$')
             THEN try_cast(regexp_extract(cant, '^${WS}*(${NUM})${WS}*$', 1) AS DOUBLE) END AS cantidad_pack
    FROM typed
),
fence_bounds AS (
    SELECT n, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper
    FROM (
        SELECT count(*)::BIGINT AS n, quantile_cont(cantidad_pack, 0.25) AS q1, quantile_cont(cantidad_pack, 0.75) AS q3
        FROM tagged WHERE stage_row IS NULL
    )
),
packs AS (
    SELECT t.*,
        list_reduce(
            list_prepend(1.0, list_transform(regexp_extract_all(producto, '${PACK}', 1), lambda s:
                CASE WHEN regexp_matches(replace(s, ',', '.'), '^(?:[0-9]+\.?[0-9]*|\.[0-9]+)$')
                     THEN try_cast(replace(s, ',', '.') AS DOUBLE) ELSE 1.0 END)),
            lambda a, b: a * b) AS factor,
        array_to_string(list_transform(regexp_extract_all(producto, '${PACK}', 2), lambda u: upper(u)), ' x ') AS units,
        regexp_replace(
            regexp_replace(
                regexp_replace(regexp_replace(producto, '${PACK}', '', 'g'), '^${WS}+|${WS}+$', '', 'g'),
                '${WS}*X${WS}*$', ''),
            '^${WS}+|${WS}+$', '', 'g') AS base_name
    FROM tagged t
),
staged4 AS (
    SELECT p.*,
        coalesce(stage_row, CASE WHEN cantidad_pack < f.lower OR cantidad_pack > f.upper THEN 'outlier' END) AS stage4,
        nullif(base_name, '') AS producto_clean,
        cantidad_pack * factor AS cantidad,
        CASE WHEN factor <> 0 THEN valor_unitario / factor END AS valor_base
    FROM packs p LEFT JOIN fence_bounds f ON TRUE
),
support AS (
    SELECT producto_clean, count(*) AS lines
    FROM staged4 WHERE stage4 IS NULL AND producto_clean IS NOT NULL
    GROUP BY producto_clean
),
staged AS (
    SELECT s.*,
        coalesce(stage4, CASE WHEN sp.lines IS NULL OR sp.lines < 15 THEN 'low_support' END) AS stage,
        ['Lunes', 'Martes', 'Miércoles', 'Jueves', 'Viernes', 'Sábado', 'Domingo'][isodow(fecha)] AS dia_semana,
        CASE WHEN month(fecha) IN (12, 1, 2) THEN 'verano' WHEN month(fecha) IN (3, 4, 5) THEN 'otoño'
             WHEN month(fecha) IN (6, 7, 8) THEN 'invierno' WHEN fecha IS NOT NULL THEN 'primavera' END AS estacion,
        CASE WHEN s.cantidad > -1 THEN ln(1 + s.cantidad) END AS cantidad_log
    FROM staged4 s LEFT JOIN support sp ON s.producto_clean = sp.producto_clean
),
clean AS (
    SELECT producto_clean AS producto, cantidad, valor_base AS valor_unitario, fecha, dia_semana, estacion, cantidad_log
    FROM staged WHERE stage IS NULL
)
