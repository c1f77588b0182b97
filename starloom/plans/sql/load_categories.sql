-- Without the columns that depend on new keys or random picks.
SELECT DISTINCT category_name, category_description
FROM {{ staging/sales_feed_typed }}
