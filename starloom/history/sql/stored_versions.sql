SELECT * REPLACE (
    make_timestamp(epoch_us(start_date)) AS start_date,
    make_timestamp(epoch_us(end_date)) AS end_date
)
FROM product_versions
