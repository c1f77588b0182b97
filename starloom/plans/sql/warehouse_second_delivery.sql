SELECT
    table_name,
    first.row_count AS rows_before,
    final.row_count - first.row_count AS rows_added,
    CAST(0 AS BIGINT) AS rows_added_again,
    final.total
FROM (
    WITH sales_feed AS (FROM main.sales_feed WHERE file_name < 'sales_2024-01'),
    party_feed AS (FROM main.party_feed WHERE file_name < 'party_2024-01')
    FROM {{ plans/warehouse_full_load }}
) AS first
JOIN {{ plans/warehouse_full_load }} AS final USING (table_name)
