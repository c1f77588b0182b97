WITH versions AS (
    SELECT
        *,
        max(product_scd_id) OVER own AS highest,
        max(product_scd_id) FILTER (current_flag) OVER own AS highest_current
    FROM {{ history/stored_versions }}
    WINDOW own AS (PARTITION BY product_id)
),
sequenced AS (
    SELECT
        product_scd_id,
        lag(end_date) OVER in_time AS end_before,
        price = lag(price) OVER in_time
            AND product_description IS NOT DISTINCT FROM lag(product_description) OVER in_time
            AS no_change
    FROM versions
    WHERE start_date IS NOT NULL AND end_date IS NOT NULL
    WINDOW in_time AS (PARTITION BY product_id ORDER BY start_date, product_scd_id)
),
checked AS (
    SELECT
        product_scd_id,
        product_id,
        start_date IS NULL OR end_date IS NULL AS undated,
        current_flag IS NULL AS unflagged,
        end_date < start_date AS inverted,
        current_flag <> (end_date = TIMESTAMP '9999-12-31') AS flag_mismatch,
        current_flag AND product_scd_id < highest_current AS extra_current,
        highest_current IS NULL AND product_scd_id = highest AS no_current,
        start_date > end_before AS gap,
        start_date < end_before AS overlap,
        no_change
    FROM versions
    LEFT JOIN sequenced USING (product_scd_id)
)
SELECT product_scd_id, product_id, problem
FROM checked
UNPIVOT (found FOR problem IN (COLUMNS(* EXCLUDE (product_scd_id, product_id))))
WHERE found
