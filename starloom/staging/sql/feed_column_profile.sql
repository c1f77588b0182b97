WITH fields AS {{ staging/feed_fields }},
listed AS (
    SELECT replace(table_name, '_feed', '') AS feed, column_name
    FROM information_schema.columns
    WHERE table_name IN ('sales_feed', 'party_feed') AND ordinal_position > 2
),
tops AS (
    SELECT feed, column_name, value AS top_value, count(*) AS top_count
    FROM fields
    WHERE value IS NOT NULL
    GROUP BY feed, column_name, value
    QUALIFY row_number() OVER (PARTITION BY feed, column_name ORDER BY count(*) DESC, value) = 1
)
SELECT
    feed,
    column_name,
    count(line_no) AS row_count,
    count(line_no) FILTER (raw_value IS NULL) AS null_count,
    count(raw_value) FILTER (value IS NULL) AS blank_count,
    count(*) FILTER (value <> raw_value) AS padded_count,
    count(DISTINCT value) AS distinct_count,
    CAST(max(length(value)) AS INTEGER) AS max_length,
    top_value,
    top_count
FROM listed
LEFT JOIN fields USING (feed, column_name)
LEFT JOIN tops USING (feed, column_name)
GROUP BY ALL
