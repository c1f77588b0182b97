WITH limited AS (
    SELECT
        *,
        CASE
            WHEN column_name IN (
                'shipment_status', 'first_name', 'last_name', 'phone', 'employee_name',
                'employee_surname', 'role'
            ) THEN 32
            WHEN feed = 'party'
                OR column_name IN ('category_name', 'product_name', 'inventory_location') THEN 64
        END AS allowed
    FROM {{ staging/feed_fields }}
)
SELECT
    feed,
    column_name,
    left(value, allowed) AS stored_value,
    count(*) FILTER (length(value) > allowed) AS cut_rows,
    CAST(max(length(value)) AS INTEGER) AS longest,
    count(DISTINCT value) AS source_values
FROM limited
GROUP BY ALL
HAVING cut_rows > 0
