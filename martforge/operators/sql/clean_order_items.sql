select * from clean_order_items
