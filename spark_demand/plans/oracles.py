"""DuckDB SQL stating the deterministic results independently; the tests compare the Spark
jobs with it.

The tables are registered as views under their own names.  Shared CTEs live in the ``.sql``
files beside this module; the constants below are the final selects.  The regular
expressions are the same grammars as the Spark column functions, written for RE2.
"""

from __future__ import annotations

from pathlib import Path

from spark_demand.functions.packs import PACK_UNITS
from spark_demand.functions.text import DECIMAL_NUMBER, WHITESPACE

_HERE = Path(__file__).parent

_TOKENS = {
    "${WS}": WHITESPACE,
    "${NUM}": DECIMAL_NUMBER,
    "${PACK}": "(?i)X" + WHITESPACE + "*([0-9.,]+)" + WHITESPACE + "*(" + "|".join(PACK_UNITS) + ")",
}


def _filled(text: str, **params: str) -> str:
    for token, value in {**_TOKENS, **{f"${{{k}}}": v for k, v in params.items()}}.items():
        text = text.replace(token, value)
    return text


def _fragment(name: str, **params: str) -> str:
    text = (_HERE / name).read_text(encoding="utf-8")
    lines = [line for line in text.splitlines() if not line.lstrip().startswith("--")]
    return _filled("\n".join(lines), **params)


def _cleaning() -> str:
    return _fragment("sales_cleaning_stages.sql")


def _panel(keys: str = "producto, split", frame: str = "2 PRECEDING AND CURRENT ROW", more_than: int = 275) -> str:
    return _fragment("daily_panel_ctes.sql", FEATURE_KEYS=keys, FRAME=frame, MORE_THAN=str(more_than))


def _orders() -> str:
    return _fragment("order_history_ctes.sql")


def _requests() -> str:
    return _fragment("forecast_request_ctes.sql")


RAW_SALES_TYPED_SQL = "SELECT line_id, producto, cant, unidad, valor_unitario, fecha FROM typed"

RAW_NULL_PROFILE_SQL = """
SELECT position::INT AS position, "column", missing::BIGINT AS missing FROM (
    SELECT 1 AS position, 'producto' AS "column", count(*) FILTER (WHERE producto IS NULL OR producto = '') AS missing FROM typed
    UNION ALL SELECT 2, 'cantidad', count(*) FILTER (WHERE cant IS NULL OR cant = '') FROM typed
    UNION ALL SELECT 3, 'unidad', count(*) FILTER (WHERE unidad IS NULL OR unidad = '') FROM typed
    UNION ALL SELECT 4, 'valor_unitario', count(*) FILTER (WHERE valor_unitario IS NULL) FROM typed
    UNION ALL SELECT 5, 'fecha', count(*) FILTER (WHERE fecha IS NULL) FROM typed
)
"""

QUANTITY_FENCES_SQL = "SELECT n, q1, q3, iqr, lower, upper FROM fence_bounds"

PACK_PARSE_SQL = """
SELECT DISTINCT producto, factor, units, base_name FROM packs WHERE producto IS NOT NULL
"""

PACK_NORMALIZED_LINES_SQL = """
SELECT producto AS producto_original, factor, units, producto_clean AS producto, cantidad, valor_base AS valor_unitario,
    fecha, dia_semana, estacion, cantidad_log
FROM staged WHERE stage4 IS NULL
"""

MIN_SUPPORT_PRODUCTS_SQL = "SELECT producto_clean AS producto, lines::BIGINT AS lines FROM support WHERE lines >= 15"

CLEAN_SALES_SQL = "SELECT producto, cantidad, valor_unitario, fecha, dia_semana, estacion, cantidad_log FROM clean"

CLEAN_SALES_REJECTS_SQL = "SELECT line_id, producto, stage FROM staged WHERE stage IS NOT NULL"

CLEANING_FUNNEL_SQL = """
SELECT s.step::INT AS step, s.stage,
    removed::BIGINT AS removed,
    ((SELECT count(*) FROM staged) - sum(removed) OVER (ORDER BY s.step))::BIGINT AS remaining,
    CASE WHEN s.stage = 'outlier' THEN (SELECT lower FROM fence_bounds) END AS lower,
    CASE WHEN s.stage = 'outlier' THEN (SELECT upper FROM fence_bounds) END AS upper
FROM (
    SELECT v.step, v.stage, CASE WHEN v.stage = 'read' THEN 0 ELSE coalesce(c.c, 0) END AS removed
    FROM (VALUES (1, 'read'), (2, 'incomplete'), (3, 'quantity_not_numeric'), (4, 'outlier'), (5, 'low_support')) v(step, stage)
    LEFT JOIN (SELECT stage, count(*) AS c FROM staged GROUP BY stage) c ON c.stage = v.stage
) s
"""

CLEAN_DATASET_SUMMARY_SQL = """
SELECT count(*)::BIGINT AS rows, 7::INT AS columns, count(DISTINCT producto)::BIGINT AS products FROM clean
"""

PRODUCT_SUMMARY_SQL = "SELECT producto, valor_unitario_mas_frec, apariciones FROM product_summary"

DAILY_DEMAND_SQL = "SELECT producto, fecha, cantidad, valor_unitario, cantidad_log FROM daily"

FREQUENT_PRODUCTS_SQL = "SELECT producto, apariciones FROM frequent"

DAILY_PANEL_SQL = "SELECT producto, cantidad, valor_unitario, fecha, dia_semana, estacion, cantidad_log FROM panel"

HOLDOUT_SPLIT_SQL = "SELECT producto, fecha, split FROM split_panel"

TRAINING_FEATURES_SQL = "SELECT * FROM training_features"

PANEL_SERVING_FEATURES_SQL = """
SELECT t.producto, (SELECT hi FROM bounds) + INTERVAL 1 DAY AS fecha,
    s.valor_unitario_mas_frec AS valor_unitario,
    arg_max(t.cantidad, t.fecha) AS cantidad_lag_1,
    avg(t.cantidad) AS cantidad_rolling_mean_3,
    stddev_samp(t.cantidad) AS cantidad_rolling_std_3,
    arg_max(t.cantidad_log, t.fecha) AS cantidad_log_lag_1,
    avg(t.cantidad_log) AS cantidad_log_rolling_mean_3,
    stddev_samp(t.cantidad_log) AS cantidad_log_rolling_std_3,
    ['Lunes', 'Martes', 'Miércoles', 'Jueves', 'Viernes', 'Sábado', 'Domingo'][isodow((SELECT hi FROM bounds) + INTERVAL 1 DAY)] AS dia_semana,
    CASE WHEN month((SELECT hi FROM bounds) + INTERVAL 1 DAY) IN (12, 1, 2) THEN 'verano'
         WHEN month((SELECT hi FROM bounds) + INTERVAL 1 DAY) IN (3, 4, 5) THEN 'otoño'
         WHEN month((SELECT hi FROM bounds) + INTERVAL 1 DAY) IN (6, 7, 8) THEN 'invierno' ELSE 'primavera' END AS estacion
FROM panel t JOIN product_summary s ON s.producto = t.producto
WHERE t.fecha >= (SELECT hi FROM bounds) - INTERVAL 2 DAY
GROUP BY t.producto, s.valor_unitario_mas_frec
"""

BASELINE_HOLDOUT_CTES = """
val AS (SELECT * FROM training_features WHERE split = 'validation'),
scored0 AS (
    SELECT producto, fecha, cantidad,
        CASE WHEN cantidad_rolling_mean_3 IS NOT NULL THEN greatest(0.0, cantidad_rolling_mean_3) END AS prediccion
    FROM val
),
scored1 AS (SELECT *, round_even(prediccion, 0) AS prediccion_redondeada FROM scored0),
scored2 AS (
    SELECT *, abs(cantidad - prediccion_redondeada) AS error_abs,
        abs(cantidad - prediccion_redondeada) / (cantidad + 1e-5) AS error_rel
    FROM scored1
),
threshold AS (SELECT quantile_cont(error_abs, 0.95) AS t FROM scored2),
labelled AS (
    SELECT s.producto, s.fecha, s.cantidad, s.prediccion_redondeada, s.prediccion, s.error_abs, s.error_rel,
        CASE WHEN s.error_abs <= 1 THEN 'Dentro del margen de ±1 unidad'
             WHEN s.error_abs > h.t THEN 'Outlier por cantidad extrema'
             WHEN s.error_rel > 0.5 THEN 'Mala predicción (Error Relativo Alto)'
             ELSE 'Predicción aceptable' END AS clasificacion_error
    FROM scored2 s CROSS JOIN threshold h
)
"""

HOLDOUT_LABELS_SQL = "SELECT * FROM labelled"

HOLDOUT_METRICS_SQL = """
SELECT count(*)::BIGINT AS n,
    CASE WHEN var_pop(cantidad) * count(*) = 0
         THEN CASE WHEN sum((cantidad - prediccion_redondeada) * (cantidad - prediccion_redondeada)) = 0 THEN 1.0 ELSE 0.0 END
         ELSE 1 - sum((cantidad - prediccion_redondeada) * (cantidad - prediccion_redondeada)) / (var_pop(cantidad) * count(*)) END AS r2,
    avg(abs(cantidad - prediccion_redondeada)) AS mae,
    100 * avg(2 * abs(prediccion_redondeada - cantidad) / (abs(cantidad) + abs(prediccion_redondeada) + 1e-8)) AS smape
FROM labelled
"""

ACTUAL_VS_PREDICTED_SQL = "SELECT fecha, producto, cantidad, prediccion_redondeada AS predicho FROM labelled"

CV_FOLD_ASSIGNMENT_SQL = """
SELECT producto, fecha,
    (CASE WHEN idx < n // 3 + (CASE WHEN n % 3 > 0 THEN 1 ELSE 0 END) THEN 0
          WHEN idx < 2 * (n // 3) + (CASE WHEN n % 3 > 0 THEN 1 ELSE 0 END) + (CASE WHEN n % 3 > 1 THEN 1 ELSE 0 END) THEN 1
          ELSE 2 END)::INT AS fold
FROM (
    SELECT producto, fecha, row_number() OVER (ORDER BY producto, fecha) - 1 AS idx, count(*) OVER () AS n
    FROM training_features WHERE split = 'train'
)
"""

FEATURE_LAYOUT_SQL = """
SELECT position::INT AS position, feature, source, level FROM (
    SELECT * FROM (VALUES
        (1, 'valor_unitario', 'valor_unitario', NULL),
        (2, 'cantidad_lag_1', 'cantidad_lag_1', NULL),
        (3, 'cantidad_rolling_mean_3', 'cantidad_rolling_mean_3', NULL),
        (4, 'cantidad_rolling_std_3', 'cantidad_rolling_std_3', NULL),
        (5, 'cantidad_log_lag_1', 'cantidad_log_lag_1', NULL),
        (6, 'cantidad_log_rolling_mean_3', 'cantidad_log_rolling_mean_3', NULL),
        (7, 'cantidad_log_rolling_std_3', 'cantidad_log_rolling_std_3', NULL)
    ) v(position, feature, source, level)
    UNION ALL
    SELECT 7 + row_number() OVER (ORDER BY source_order, level) AS position, source || '_' || level AS feature, source, level
    FROM (
        SELECT source, source_order, level, row_number() OVER (PARTITION BY source ORDER BY level) AS rn
        FROM (
            SELECT DISTINCT 'producto' AS source, 1 AS source_order, producto AS level FROM training_features WHERE split = 'train'
            UNION ALL SELECT DISTINCT 'dia_semana', 2, dia_semana FROM training_features WHERE split = 'train'
            UNION ALL SELECT DISTINCT 'estacion', 3, estacion FROM training_features WHERE split = 'train'
        )
    ) WHERE rn > 1
)
"""

STREAM_ACCEPTED_SQL = """
SELECT line_id, producto_clean AS producto, cantidad, valor_base AS valor_unitario, fecha, dia_semana, estacion, cantidad_log
FROM staged WHERE stage_row IS NULL
"""

ENCODED_FEATURES_SQL = """
SELECT producto, fecha, position, value FROM (
    SELECT v.producto, v.fecha, n.position, n.value
    FROM (SELECT * FROM training_features WHERE split = 'validation') v,
    LATERAL (SELECT * FROM (VALUES
        (1, v.valor_unitario), (2, v.cantidad_lag_1), (3, v.cantidad_rolling_mean_3), (4, v.cantidad_rolling_std_3),
        (5, v.cantidad_log_lag_1), (6, v.cantidad_log_rolling_mean_3), (7, v.cantidad_log_rolling_std_3)
    ) t(position, value)) n
    WHERE n.value <> 0
    UNION ALL
    SELECT v.producto, v.fecha, l.position, 1.0 AS value
    FROM (SELECT * FROM training_features WHERE split = 'validation') v
    JOIN layout l ON (l.source = 'producto' AND l.level = v.producto AND v.producto <> (SELECT min(producto) FROM training_features WHERE split = 'validation'))
        OR (l.source = 'dia_semana' AND l.level = v.dia_semana AND v.dia_semana <> (SELECT min(dia_semana) FROM training_features WHERE split = 'validation'))
        OR (l.source = 'estacion' AND l.level = v.estacion AND v.estacion <> (SELECT min(estacion) FROM training_features WHERE split = 'validation'))
)
"""

ORDER_HISTORY_SQL = "SELECT * FROM history"

ORDER_HISTORY_REJECTS_SQL = """
SELECT od.id, od.order_id, od.product_id, od.quantity,
    CASE WHEN o.id IS NULL AND p.id IS NULL THEN 'no_order_no_product' WHEN o.id IS NULL THEN 'no_order' ELSE 'no_product' END AS reason
FROM order_details od
LEFT JOIN customer_orders o ON od.order_id = o.id
LEFT JOIN products p ON od.product_id = p.id
WHERE o.id IS NULL OR p.id IS NULL
"""

HISTORY_LINE_FEATURES_SQL = """
SELECT order_detail_id, order_date, product_name, quantity, cantidad_lag_1, cantidad_rolling_mean_3, cantidad_rolling_std_3,
    CASE WHEN coalesce(cantidad_lag_1, 0.0) > -1 THEN ln(1 + coalesce(cantidad_lag_1, 0.0)) END AS cantidad_log_lag_1,
    CASE WHEN cantidad_rolling_mean_3 > -1 THEN ln(1 + cantidad_rolling_mean_3) END AS cantidad_log_rolling_mean_3,
    CASE WHEN cantidad_rolling_std_3 > -1 THEN ln(1 + cantidad_rolling_std_3) END AS cantidad_log_rolling_std_3
FROM line_features
"""

HISTORY_PREVIEW_SQL = """
SELECT (row_number() OVER (ORDER BY order_date ASC NULLS LAST, order_detail_id))::INT AS rank,
    order_detail_id, order_date, product_name, quantity
FROM history
QUALIFY rank <= 20
"""

FORECAST_STATE_SQL = """
SELECT product_name, list(quantity ORDER BY order_date ASC NULLS LAST, order_detail_id) FILTER (WHERE from_end <= 3) AS ultimos
FROM line_features GROUP BY product_name
"""

LATEST_FORECAST_BASELINE_SQL = """
SELECT product_name, round_even(cantidad_rolling_mean_3 * 100, 0) / 100 AS predicted_quantity
FROM line_features WHERE from_end = 1
"""

ORDER_DAILY_DEMAND_SQL = "SELECT product_name, fecha, cantidad, lineas FROM daily_orders"


FORECAST_REQUEST_ITEMS_SQL = "SELECT request_id, position, start_date, days, season, product_name, price FROM request_items"

REQUEST_REJECTS_SQL = "SELECT request_id, reason FROM parsed_requests WHERE reason IS NOT NULL"

MATCHED_REQUEST_ITEMS_SQL = "SELECT request_id, position, product_name, lines FROM matched"

TAIL_FEATURES_SQL = """
SELECT request_id, position, product_name, lag AS cantidad_lag_1, mean AS cantidad_rolling_mean_3, std AS cantidad_rolling_std_3,
    CASE WHEN lag > -1 THEN ln(1 + lag) END AS cantidad_log_lag_1,
    CASE WHEN mean > -1 THEN ln(1 + mean) END AS cantidad_log_rolling_mean_3,
    CASE WHEN std > 0 THEN ln(1 + std) ELSE 0.0 END AS cantidad_log_rolling_std_3
FROM (
    SELECT *, CASE WHEN mean IS NOT NULL
        THEN sqrt(list_reduce(list_transform(state, lambda x: (x - mean) * (x - mean)), lambda a, b: a + b) / len(state)) END AS std
    FROM (
        SELECT *, state[-1] AS lag,
            CASE WHEN list_count(state) = len(state) THEN list_reduce(state, lambda a, b: a + b) / len(state) END AS mean
        FROM seeded
    )
)
"""

AS_OF_SEED_CTES = """
as_of_lines AS (
    SELECT m.request_id, m.position, m.product_name, m.start_date, m.days, m.price,
        list(h.quantity ORDER BY h.order_date, h.order_detail_id) AS known
    FROM matched m
    JOIN history h ON h.product_name = m.product_name AND h.order_date IS NOT NULL
        AND CAST(h.order_date AS DATE) <= m.start_date
    GROUP BY m.request_id, m.position, m.product_name, m.start_date, m.days, m.price
),
seeded_as_of AS (
    SELECT request_id, position, product_name, start_date, days, price, known[-3:] AS state FROM as_of_lines
)
"""

RECURSIVE_BASELINE_CTES = """
recursion(request_id, position, product_name, start_date, days, step, state, q) AS (
    SELECT request_id, position, product_name, start_date, days, 0, state, NULL::DOUBLE FROM ${SEED}
    UNION ALL
    SELECT request_id, position, product_name, start_date, days, step + 1,
        list_append(state, next_q)[-3:], next_q
    FROM (
        SELECT *, CASE WHEN list_count(state[-3:]) = len(state[-3:])
            THEN greatest(0.0, round_even(list_reduce(state[-3:], lambda a, b: a + b) / len(state[-3:]) * 100, 0) / 100) END AS next_q
        FROM recursion WHERE step < days
    )
)
"""

RECURSIVE_BASELINE_SQL = """
SELECT request_id, position, product_name, step::INT AS step, (start_date + step::INT)::DATE AS fecha, q AS predicted_quantity
FROM recursion WHERE step >= 1
"""

HORIZON_TOTALS_BASELINE_SQL = """
SELECT m.request_id, m.position, m.product_name, m.days,
    CASE WHEN m.days <= 0 THEN 0.0 ELSE round_even(t.total * 100, 0) / 100 END AS predicted_total
FROM seeded m
LEFT JOIN (
    SELECT request_id, position, list_reduce(list(q ORDER BY step), lambda a, b: a + b) AS total
    FROM recursion WHERE step >= 1 GROUP BY request_id, position
) t ON t.request_id = m.request_id AND t.position = m.position
"""


DEMAND_PATTERNS_SQL = """
SELECT producto, dias_venta, intervalo, cv2,
    CASE WHEN intervalo < 1.32 AND cv2 < 0.49 THEN 'suave' WHEN cv2 < 0.49 THEN 'intermitente'
         WHEN intervalo < 1.32 THEN 'errática' ELSE 'grumosa' END AS patron
FROM (
    SELECT producto, count(*) AS dias_venta, any_value(days) / count(*) AS intervalo, (stddev_pop(cantidad) / avg(cantidad)) ^ 2 AS cv2
    FROM daily, (SELECT min(order_date)::DATE AS lo, max(order_date)::DATE AS hi, date_diff('day', lo, hi) + 1 AS days FROM customer_orders)
    WHERE fecha BETWEEN lo AND hi AND cantidad > 0
    GROUP BY producto
)
"""

DOUBLE_EXPORTED_SALES_SQL = """
SELECT producto_clean AS producto, count(*) AS lineas, sum(cantidad) AS cantidad,
    count(*) FILTER (WHERE copy_number > 1) AS lineas_copia, coalesce(sum(cantidad) FILTER (WHERE copy_number > 1), 0.0) AS cantidad_copia
FROM staged WHERE stage IS NULL AND producto_clean IS NOT NULL GROUP BY producto_clean
"""

#: Base names of all ordered products, by the same rule as in the cleaning stages.
TRAINING_SERVING_SKEW_CTES = """
served AS (
    SELECT * FROM all_served
    WHERE regexp_replace(
            regexp_replace(regexp_replace(regexp_replace(product_name, '${PACK}', '', 'g'), '^${WS}+|${WS}+$', '', 'g'), '${WS}*X${WS}*$', ''),
            '^${WS}+|${WS}+$', '', 'g') IN (SELECT producto FROM training_features WHERE split = 'train')
),
samples AS (
    SELECT variable, round(value, 6) AS value, training FROM (
        SELECT true AS training, COLUMNS('^cantidad_.*_[13]$') FROM training_features WHERE split = 'train'
        UNION ALL BY NAME SELECT false AS training, COLUMNS('^cantidad_.*_[13]$') FROM served
    ) UNPIVOT (value FOR variable IN (COLUMNS('^cantidad_.*_[13]$')))
),
shares AS (
    SELECT variable,
        count(*) FILTER (WHERE training) OVER up_to / nullif(count(*) FILTER (WHERE training) OVER (PARTITION BY variable), 0) AS a,
        count(*) FILTER (WHERE NOT training) OVER up_to / nullif(count(*) FILTER (WHERE NOT training) OVER (PARTITION BY variable), 0) AS b
    FROM samples WINDOW up_to AS (PARTITION BY variable ORDER BY value)
)
"""

TRAINING_SERVING_SKEW_SQL = """
SELECT v.variable, coalesce(n_entrenamiento, 0)::BIGINT AS n_entrenamiento, coalesce(n_servicio, 0)::BIGINT AS n_servicio,
    media_entrenamiento, media_servicio, distancia
FROM (
    SELECT unnest(['cantidad_lag_1', 'cantidad_rolling_mean_3', 'cantidad_rolling_std_3',
        'cantidad_log_lag_1', 'cantidad_log_rolling_mean_3', 'cantidad_log_rolling_std_3']) AS variable
) v
LEFT JOIN (
    SELECT variable, count(*) FILTER (WHERE training) AS n_entrenamiento, count(*) FILTER (WHERE NOT training) AS n_servicio,
        avg(value) FILTER (WHERE training) AS media_entrenamiento, avg(value) FILTER (WHERE NOT training) AS media_servicio
    FROM samples GROUP BY variable
) m ON m.variable = v.variable
LEFT JOIN (SELECT variable, max(abs(a - b)) AS distancia FROM shares GROUP BY variable) d ON d.variable = v.variable
"""


def _with(ctes: list[str], select: str) -> str:
    return "WITH " + ",\n".join(c.strip().rstrip(",") for c in ctes) + "\n" + select.strip()


def _recursive(select: str, seed: str = "seeded", extra: list[str] | None = None) -> str:
    ctes = [_orders(), _requests(), *(extra or []), RECURSIVE_BASELINE_CTES.replace("${SEED}", seed)]
    return "WITH RECURSIVE " + _with(ctes, select)[len("WITH "):]


def oracle_queries() -> dict[str, str]:
    """DuckDB SQL per result name."""
    clean, orders = _cleaning(), _orders()
    panel = [clean, _panel()]
    return {
        "raw_sales_typed": _with([clean], RAW_SALES_TYPED_SQL),
        "raw_null_profile": _with([clean], RAW_NULL_PROFILE_SQL),
        "quantity_fences": _with([clean], QUANTITY_FENCES_SQL),
        "pack_parse": _with([clean], PACK_PARSE_SQL),
        "pack_normalized_lines": _with([clean], PACK_NORMALIZED_LINES_SQL),
        "min_support_products": _with([clean], MIN_SUPPORT_PRODUCTS_SQL),
        "clean_sales": _with([clean], CLEAN_SALES_SQL),
        "clean_sales_rejects": _with([clean], CLEAN_SALES_REJECTS_SQL),
        "cleaning_funnel": _with([clean], CLEANING_FUNNEL_SQL),
        "clean_dataset_summary": _with([clean], CLEAN_DATASET_SUMMARY_SQL),
        "product_summary": _with(panel, PRODUCT_SUMMARY_SQL),
        "daily_demand": _with(panel, DAILY_DEMAND_SQL),
        "frequent_products": _with(panel, FREQUENT_PRODUCTS_SQL),
        "daily_panel": _with(panel, DAILY_PANEL_SQL),
        "holdout_split": _with(panel, HOLDOUT_SPLIT_SQL),
        "training_features": _with(panel, TRAINING_FEATURES_SQL),
        "leak_free_features": _with([clean, _panel(frame="3 PRECEDING AND 1 PRECEDING")], TRAINING_FEATURES_SQL),
        "features_before_split": _with([clean, _panel(keys="producto")], TRAINING_FEATURES_SQL),
        "panel_serving_features": _with(panel, PANEL_SERVING_FEATURES_SQL),
        "holdout_error_labels_baseline": _with([*panel, BASELINE_HOLDOUT_CTES], HOLDOUT_LABELS_SQL),
        "holdout_metrics_baseline": _with([*panel, BASELINE_HOLDOUT_CTES], HOLDOUT_METRICS_SQL),
        "actual_vs_predicted_baseline": _with([*panel, BASELINE_HOLDOUT_CTES], ACTUAL_VS_PREDICTED_SQL),
        "cv_fold_assignment": _with(panel, CV_FOLD_ASSIGNMENT_SQL),
        "feature_layout": _with(panel, FEATURE_LAYOUT_SQL),
        "encoded_features": _with([*panel, "layout AS (" + FEATURE_LAYOUT_SQL.strip() + ")"], ENCODED_FEATURES_SQL),
        "raw_sales_stream_validation": _with([clean], STREAM_ACCEPTED_SQL),
        "demand_patterns": _with(panel, DEMAND_PATTERNS_SQL),
        "double_exported_sales": _with([clean], DOUBLE_EXPORTED_SALES_SQL),
        "training_serving_skew": _with([*panel, orders, f"all_served AS ({HISTORY_LINE_FEATURES_SQL})", _filled(TRAINING_SERVING_SKEW_CTES)], TRAINING_SERVING_SKEW_SQL),
        "order_history": _with([orders], ORDER_HISTORY_SQL),
        "order_history_rejects": ORDER_HISTORY_REJECTS_SQL.strip(),
        "history_line_features": _with([orders], HISTORY_LINE_FEATURES_SQL),
        "history_preview": _with([orders], HISTORY_PREVIEW_SQL),
        "forecast_state": _with([orders], FORECAST_STATE_SQL),
        "latest_forecast_baseline": _with([orders], LATEST_FORECAST_BASELINE_SQL),
        "order_demand_stream": _with([orders], ORDER_DAILY_DEMAND_SQL),
        "order_daily_demand_merge": _with([orders], ORDER_DAILY_DEMAND_SQL),
        "forecast_request_items": _with([orders, _requests()], FORECAST_REQUEST_ITEMS_SQL),
        "request_stream_intake": _with([orders, _requests()], FORECAST_REQUEST_ITEMS_SQL),
        "request_rejects": _with([orders, _requests()], REQUEST_REJECTS_SQL),
        "matched_request_items": _with([orders, _requests()], MATCHED_REQUEST_ITEMS_SQL),
        "tail_features": _with([orders, _requests()], TAIL_FEATURES_SQL),
        "recursive_forecast_baseline": _recursive(RECURSIVE_BASELINE_SQL),
        "forecast_upsert": _recursive(RECURSIVE_BASELINE_SQL),
        "horizon_totals_baseline": _recursive(HORIZON_TOTALS_BASELINE_SQL),
        "as_of_recursive_forecast_baseline": _recursive(RECURSIVE_BASELINE_SQL, "seeded_as_of", [AS_OF_SEED_CTES]),
    }
