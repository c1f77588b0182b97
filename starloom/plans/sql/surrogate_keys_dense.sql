SELECT
    order_id,
    if(order_date < DATE '2024-10-01', 1, 2) AS load_no,
    row_number() OVER (ORDER BY load_no, product_id, order_date, order_id) AS order_key
FROM shop_orders
