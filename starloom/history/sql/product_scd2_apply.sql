-- Without the columns that depend on new keys or random picks.
WITH opened AS {{ history/open_versions }},
states AS (
    SELECT 'stored' AS origin, product_scd_id AS origin_id, * EXCLUDE (product_scd_id)
    FROM opened
    UNION ALL BY NAME
    SELECT
        'update' AS origin,
        updates.* RENAME (update_id AS origin_id, change_ts AS start_date),
        product_name,
        TIMESTAMP '9999-12-31' AS end_date
    FROM {{ history/distinct_updates }} AS updates
    JOIN opened USING (product_id)
    WHERE opened.start_date IS NULL OR change_ts >= opened.start_date
),
compared AS (
    SELECT
        *,
        row_number() OVER in_turn AS turn,
        price <> lag(price) OVER in_turn
            OR product_description <> lag(product_description) OVER in_turn AS changed
    FROM states
    WINDOW in_turn AS (PARTITION BY product_id ORDER BY origin, start_date, origin_id)
),
versions AS (
    SELECT
        first(origin ORDER BY turn) AS origin,
        first(origin_id ORDER BY turn) AS origin_id,
        product_id,
        last(category_id ORDER BY turn) AS category_id,
        last(supplier_id ORDER BY turn) AS supplier_id,
        product_name,
        last(product_description ORDER BY turn) AS product_description,
        price,
        first(start_date ORDER BY turn) AS start_date,
        first(end_date ORDER BY turn) AS end_date,
        number
    FROM (
        SELECT *, count(*) FILTER (changed) OVER (PARTITION BY product_id ORDER BY turn) AS number
        FROM compared
    )
    GROUP BY product_id, product_name, price, number
)
SELECT
    * EXCLUDE (end_date, number),
    coalesce(lead(start_date) OVER in_turn, end_date) AS end_date,
    lead(number) OVER in_turn IS NULL AS current_flag
FROM versions
WINDOW in_turn AS (PARTITION BY product_id ORDER BY number)
UNION ALL
SELECT 'stored', *
FROM {{ history/stored_versions }}
ANTI JOIN opened USING (product_scd_id)
