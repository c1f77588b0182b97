-- Without the columns that depend on new keys or random picks.
SELECT * RENAME (supplier_id AS src_supplier_id)
FROM shop_suppliers
ANTI JOIN {{ plans/load_suppliers }} USING (supplier_name)
