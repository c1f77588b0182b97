FROM shop_products
SEMI JOIN shop_categories USING (category_id)
SEMI JOIN shop_suppliers USING (supplier_id)
