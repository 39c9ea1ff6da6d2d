select * from clean_orders
