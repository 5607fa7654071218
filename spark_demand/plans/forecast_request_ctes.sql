-- Request validation, request items, matching and seeded state as DuckDB CTEs.
requests AS (
    SELECT DISTINCT ON (request_id) request_id, body FROM forecast_requests
),
request_fields AS (
    SELECT request_id, body,
        CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT' THEN 1 ELSE 0 END AS is_object
    FROM requests
),
request_values AS (
    SELECT request_id, body, is_object,
        CASE WHEN is_object = 1 THEN json_extract(body, '$.date') END AS date_json,
        CASE WHEN is_object = 1 THEN json_extract(body, '$.days') END AS days_json,
        CASE WHEN is_object = 1 THEN json_extract(body, '$.season') END AS season_json,
        CASE WHEN is_object = 1 THEN json_extract(body, '$.products') END AS products_json
    FROM request_fields
),
request_checked AS (
    SELECT *,
        CASE WHEN json_type(date_json) = 'VARCHAR'
                  AND regexp_matches(json_extract_string(date_json, '$'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[T ].*)?$')
             THEN try_strptime(left(json_extract_string(date_json, '$'), 10), '%Y-%m-%d')::DATE END AS start_date,
        CASE WHEN days_json IS NULL THEN 1
             WHEN json_type(days_json) IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(days_json, '$') AS INTEGER) END AS days
    FROM request_values
),
parsed_requests AS (
    SELECT request_id, start_date, days,
        CASE WHEN json_type(season_json) IS NULL OR json_type(season_json) = 'NULL' THEN NULL
             ELSE json_extract_string(season_json, '$') END AS season,
        products_json,
        CASE WHEN body IS NULL THEN 'no_body'
             WHEN is_object = 0 THEN 'bad_json'
             WHEN date_json IS NULL OR json_type(date_json) = 'NULL' THEN 'no_date'
             WHEN start_date IS NULL THEN 'bad_date'
             WHEN days IS NULL THEN 'bad_days'
        END AS reason
    FROM request_checked
),
request_lists AS (
    SELECT request_id, start_date, days, season,
        CASE WHEN json_type(products_json) = 'ARRAY' THEN json_extract(products_json, '$[*]') ELSE [] END AS items
    FROM parsed_requests WHERE reason IS NULL
),
request_items AS (
    SELECT request_id, (position - 1)::INT AS position, start_date, days::INT AS days, season,
        CASE WHEN json_type(item, '$.productName') = 'VARCHAR' THEN json_extract_string(item, '$.productName') END AS product_name,
        CASE WHEN json_extract(item, '$.price') IS NULL THEN 0.0
             WHEN json_type(item, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract_string(item, '$.price')::DOUBLE
        END AS price
    FROM (SELECT request_id, start_date, days, season, unnest(items) AS item, unnest(range(1, len(items) + 1)) AS position FROM request_lists)
),
product_lines AS (
    SELECT product_name, count(*)::BIGINT AS lines FROM history WHERE product_name IS NOT NULL GROUP BY product_name
),
matched AS (
    SELECT i.*, p.lines FROM request_items i JOIN product_lines p ON i.product_name = p.product_name
),
last_three AS (
    SELECT product_name, list(quantity ORDER BY order_date ASC NULLS LAST, order_detail_id) FILTER (WHERE from_end <= 3) AS ultimos
    FROM line_features GROUP BY product_name
),
seeded AS (
    SELECT m.request_id, m.position, m.product_name, m.start_date, m.days, m.price, s.ultimos AS state
    FROM matched m JOIN last_three s ON m.product_name = s.product_name
)
