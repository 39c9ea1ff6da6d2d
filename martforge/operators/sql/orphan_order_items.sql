select * from clean_order_items where order_id not in (select order_id from clean_orders)
