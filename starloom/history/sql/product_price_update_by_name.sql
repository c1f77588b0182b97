-- Without the columns that depend on new keys or random picks.
WITH marked AS (
    SELECT
        *,
        product_name = 'Velmora Gouache Pan Tin Ochre' AND current_flag AND price <> 29.99 AS hit
    FROM {{ history/stored_versions }}
)
SELECT
    'stored' AS origin,
    product_scd_id AS origin_id,
    * EXCLUDE (product_scd_id, end_date, current_flag, hit),
    if(hit, TIMESTAMP '2025-01-01', end_date) AS end_date,
    if(hit, false, current_flag) AS current_flag
FROM marked
UNION ALL
SELECT
    'successor', product_scd_id, product_id, category_id, supplier_id, product_name,
    product_description, 29.99, TIMESTAMP '2025-01-01', TIMESTAMP '9999-12-31', true
FROM marked
WHERE hit
