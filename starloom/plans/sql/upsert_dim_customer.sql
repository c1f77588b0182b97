-- Without the columns that depend on new keys or random picks.
WITH fed AS (
    SELECT email, struct_pack(first_name, last_name, phone, address) AS earlier
    FROM {{ staging/party_feed_typed }}
    QUALIFY row_number() OVER (PARTITION BY email ORDER BY file_name DESC, line_no DESC) = 1
),
shop AS (
    SELECT email, struct_pack(first_name, last_name, phone, address) AS later
    FROM shop_customers
    QUALIFY row_number() OVER (PARTITION BY email ORDER BY customer_id DESC) = 1
)
SELECT
    email,
    unnest(coalesce(later, earlier)),
    CASE
        WHEN earlier IS NULL THEN 'inserted'
        WHEN later IS NULL OR later IS NOT DISTINCT FROM earlier THEN 'unchanged'
        ELSE 'updated'
    END AS action
FROM fed
FULL JOIN shop USING (email)
