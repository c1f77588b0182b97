SELECT
    file_name,
    count(*) AS row_count,
    count(*) FILTER (typed.line_no IS NULL) AS bad_rows,
    min(sales_feed.line_no) FILTER (typed.line_no IS NULL) AS first_bad_line,
    bad_rows = 0 AS loaded,
    if(loaded, row_count, 0) AS stored_rows
FROM sales_feed
LEFT JOIN {{ staging/sales_feed_typed }} AS typed USING (file_name, line_no)
GROUP BY file_name
