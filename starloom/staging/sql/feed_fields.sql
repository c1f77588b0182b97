-- One row per field of every record of both feeds.
SELECT *, nullif(trim(raw_value, ' '), '') AS value
FROM (
    SELECT 'sales' AS feed, *
    FROM sales_feed
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (file_name, line_no))))
    UNION ALL
    SELECT 'party' AS feed, *
    FROM party_feed
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (file_name, line_no))))
)
