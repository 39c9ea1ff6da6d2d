select order_id, customer_id, order_date, status from clean_orders
where order_id not in (select order_id from clean_order_items)
