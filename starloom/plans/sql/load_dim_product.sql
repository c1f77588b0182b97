-- Without the columns that depend on new keys or random picks.
SELECT DISTINCT
    * EXCLUDE (stock_quantity),
    TIMESTAMP '2025-01-01' AS start_date,
    TIMESTAMP '9999-12-31' AS end_date,
    true AS current_flag
FROM {{ plans/load_shop_products }}
