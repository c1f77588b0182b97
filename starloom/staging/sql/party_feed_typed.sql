WITH cleaned AS (
    SELECT
        file_name,
        line_no,
        left(nullif(trim(first_name, ' '), ''), 32) AS first_name,
        left(nullif(trim(last_name, ' '), ''), 32) AS last_name,
        left(nullif(trim(email, ' '), ''), 64) AS email,
        left(nullif(trim(phone, ' '), ''), 32) AS phone,
        left(nullif(trim(address, ' '), ''), 64) AS address,
        left(nullif(trim(supplier_name, ' '), ''), 64) AS supplier_name,
        left(nullif(trim(supplier_contact_info, ' '), ''), 64) AS supplier_contact_info,
        left(nullif(trim(country, ' '), ''), 64) AS country,
        left(nullif(trim(employee_name, ' '), ''), 32) AS employee_name,
        left(nullif(trim(employee_surname, ' '), ''), 32) AS employee_surname,
        left(nullif(trim(role, ' '), ''), 32) AS role,
        left(nullif(trim(employee_contact_info, ' '), ''), 64) AS employee_contact_info
    FROM party_feed
)
SELECT *
FROM cleaned
WHERE COLUMNS(
    * EXCLUDE (phone, address, supplier_contact_info, country, employee_contact_info)
) IS NOT NULL
