WITH states AS (
    SELECT product_id, price, product_description, start_date, 0 AS weight, product_scd_id AS id
    FROM {{ history/stored_versions }}
    WHERE start_date IS NOT NULL
    UNION ALL
    SELECT product_id, price, product_description, change_ts, 1, update_id
    FROM {{ history/distinct_updates }}
),
counted AS (
    SELECT *
    FROM states
    WINDOW rivals AS (PARTITION BY product_id, start_date ORDER BY weight DESC, id DESC)
    QUALIFY row_number() OVER rivals = 1
),
changes AS (
    SELECT *
    FROM counted
    WINDOW in_time AS (PARTITION BY product_id ORDER BY start_date)
    QUALIFY price IS DISTINCT FROM lag(price) OVER in_time
        OR product_description IS DISTINCT FROM lag(product_description) OVER in_time
)
SELECT
    product_id,
    CAST(row_number() OVER in_time AS INTEGER) AS version_no,
    price,
    product_description,
    start_date,
    lead(start_date, 1, TIMESTAMP '9999-12-31') OVER in_time AS end_date,
    lead(start_date) OVER in_time IS NULL AS current_flag
FROM changes
WINDOW in_time AS (PARTITION BY product_id ORDER BY start_date)
