SELECT *
FROM {{ history/stored_versions }}
WHERE current_flag
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY product_scd_id DESC) = 1
