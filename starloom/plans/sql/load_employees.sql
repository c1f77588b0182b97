-- Without the columns that depend on new keys or random picks.
SELECT DISTINCT
    employee_name AS first_name,
    employee_surname AS last_name,
    role,
    employee_contact_info AS contact_info
FROM {{ staging/party_feed_typed }}
