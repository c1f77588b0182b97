-- Without the columns that depend on new keys or random picks.
WITH latest AS (
    SELECT *
    FROM {{ history/distinct_updates }}
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY change_ts DESC, update_id DESC) = 1
)
SELECT
    v.product_id,
    CASE
        WHEN u.update_id IS NULL THEN 'untouched'
        WHEN u.price <> v.price OR u.product_description IS DISTINCT FROM v.product_description
            THEN 'versioned'
        WHEN u.category_id <> v.category_id OR u.supplier_id <> v.supplier_id THEN 'overwritten'
        ELSE 'untouched'
    END AS action,
    if(action = 'versioned', v.product_scd_id, NULL) AS closed_scd_id,
    coalesce(u.category_id, v.category_id) AS category_id,
    coalesce(u.supplier_id, v.supplier_id) AS supplier_id,
    v.product_name,
    if(action = 'versioned', u.product_description, v.product_description) AS product_description,
    coalesce(u.price, v.price) AS price,
    if(action = 'versioned', u.change_ts, v.start_date) AS start_date
FROM {{ history/open_versions }} AS v
LEFT JOIN latest AS u
    ON u.product_id = v.product_id AND u.change_ts >= coalesce(v.start_date, '-infinity')
