SELECT as_of, product_id, product_scd_id, product_name, category_id, supplier_id, price
FROM generate_series(TIMESTAMP '2022-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 YEAR)
    AS moments (as_of)
JOIN {{ history/stored_versions }}
    ON as_of >= coalesce(start_date, '-infinity') AND as_of < coalesce(end_date, 'infinity')
QUALIFY row_number() OVER (
    PARTITION BY as_of, product_id ORDER BY start_date DESC NULLS LAST, product_scd_id DESC
) = 1
