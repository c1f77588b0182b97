-- Without the columns that depend on new keys or random picks.
SELECT DISTINCT first_name, last_name, email, phone, address
FROM {{ staging/party_feed_typed }}
