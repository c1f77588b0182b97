SELECT DISTINCT * EXCLUDE (logged_ts) REPLACE (make_timestamp(epoch_us(change_ts)) AS change_ts)
FROM product_updates
