-- Without the columns that depend on new keys or random picks.
SELECT * RENAME (category_id AS src_category_id)
FROM shop_categories
ANTI JOIN {{ plans/load_categories }} USING (category_name)
