select * from dim_products
