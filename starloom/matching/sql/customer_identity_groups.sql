WITH RECURSIVE details AS (
    SELECT
        customer_id,
        'email' AS kind,
        translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS detail
    FROM shop_customers
    WHERE detail <> ''
    UNION ALL
    SELECT customer_id, 'phone', regexp_replace(phone, '[^0-9]', '', 'g') AS detail
    FROM shop_customers
    WHERE trim(detail, '0') <> ''
),
links AS (
    SELECT one.customer_id, other.customer_id AS neighbour
    FROM details AS one
    JOIN details AS other USING (kind, detail)
),
reached AS (
    SELECT customer_id, customer_id AS member FROM shop_customers
    UNION
    SELECT reached.customer_id, neighbour FROM reached JOIN links ON links.customer_id = member
),
grouped AS (
    SELECT customer_id, min(member) AS group_id, count(*) AS group_size
    FROM reached
    GROUP BY customer_id
)
SELECT *
FROM grouped
JOIN (
    SELECT
        group_id,
        count(order_id) AS group_orders,
        CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20, 2)) AS group_revenue
    FROM grouped
    LEFT JOIN shop_orders USING (customer_id)
    GROUP BY group_id
) USING (group_id)
