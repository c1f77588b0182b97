WITH RECURSIVE details AS (
    SELECT
        supplier_id,
        kind,
        translate(trim(text, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS detail
    FROM shop_suppliers
    UNPIVOT (text FOR kind IN (supplier_name, contact_info))
    WHERE detail <> ''
),
links AS (
    SELECT one.supplier_id, other.supplier_id AS neighbour
    FROM details AS one
    JOIN details AS other USING (kind, detail)
),
reached AS (
    SELECT supplier_id, supplier_id AS member FROM shop_suppliers
    UNION
    SELECT reached.supplier_id, neighbour FROM reached JOIN links ON links.supplier_id = member
),
grouped AS (
    SELECT supplier_id, min(member) AS group_id, count(*) AS group_size
    FROM reached
    GROUP BY supplier_id
)
SELECT grouped.*, count(DISTINCT country) OVER (PARTITION BY group_id) AS group_countries
FROM grouped
JOIN shop_suppliers USING (supplier_id)
