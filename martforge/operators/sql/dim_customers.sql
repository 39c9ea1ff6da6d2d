select * from dim_customers
