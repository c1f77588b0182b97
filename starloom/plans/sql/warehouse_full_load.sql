SELECT 'dim_category' AS table_name, count(*) AS row_count, CAST(NULL AS DECIMAL(20, 2)) AS total
FROM {{ plans/load_categories }}
UNION ALL
SELECT 'dim_supplier', count(*), NULL
FROM {{ plans/load_suppliers }}
UNION ALL
SELECT 'dim_customer', count(*), NULL
FROM {{ plans/load_customers }}
UNION ALL
SELECT 'dim_employee', count(*), NULL
FROM {{ plans/load_employees }}
UNION ALL
SELECT 'dim_product', count(*), CAST(sum(price) AS DECIMAL(20, 2))
FROM {{ plans/load_dim_product }}
UNION ALL
SELECT 'dim_date', count(*), NULL
FROM {{ plans/load_dim_date }}
UNION ALL
SELECT 'fact_orders', count(*), CAST(sum(total_amount) AS DECIMAL(20, 2))
FROM {{ plans/load_fact_orders }}
UNION ALL
SELECT 'fact_shipments', count(*), NULL
FROM {{ plans/load_fact_shipments }}
UNION ALL
SELECT 'fact_inventory', count(*), CAST(sum(quantity) AS DECIMAL(20, 2))
FROM {{ plans/load_inventory }}
