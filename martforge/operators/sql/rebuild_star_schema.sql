select 'clean_orders' as table_name, cast(count(*) as bigint) as row_count from clean_orders
union all select 'clean_order_items', count(*) from clean_order_items
union all select 'dim_customers', count(*) from dim_customers
union all select 'dim_products', count(*) from dim_products
union all select 'dim_date', count(*) from dim_date
union all select 'fact_sales', count(*) from fact_sales
union all select 'sales_analysis', count(*) from sales_analysis
union all select 'customer_kpis', count(*) from customer_kpis
