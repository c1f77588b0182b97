-- Without the columns that depend on new keys or random picks.
SELECT DISTINCT supplier_name, supplier_contact_info AS contact_info, country
FROM {{ staging/party_feed_typed }}
