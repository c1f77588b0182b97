WITH records AS (
    SELECT file_name, line_no, list(value ORDER BY column_name) AS record
    FROM {{ staging/feed_fields }}
    WHERE feed = 'sales'
    GROUP BY ALL
),
placed AS (
    SELECT file_name, row_number() OVER copies AS copy, first(file_name) OVER copies AS first_file
    FROM records
    WINDOW copies AS (PARTITION BY record ORDER BY file_name, line_no)
)
SELECT
    file_name,
    count(*) AS row_count,
    count(*) FILTER (copy = 1) AS new_rows,
    count(*) FILTER (copy > 1 AND first_file = file_name) AS repeated_in_file,
    count(*) FILTER (first_file < file_name) AS seen_before,
    new_rows = 0 AS fully_resent
FROM placed
GROUP BY file_name
