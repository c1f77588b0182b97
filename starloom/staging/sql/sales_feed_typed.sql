SELECT * EXCLUDE (undated)
FROM {{ staging/sales_fields_parsed }}
WHERE COLUMNS(* EXCLUDE (category_description, product_description, shipment_date)) IS NOT NULL
    AND (undated OR shipment_date IS NOT NULL)
