-- Without the columns that depend on new keys or random picks.
SELECT * RENAME (employee_id AS src_employee_id)
FROM shop_employees
ANTI JOIN {{ plans/load_employees }} USING (contact_info)
