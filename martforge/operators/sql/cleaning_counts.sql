select (select count(*) from order_feed) as total_stg_orders,
       (select count(*) from clean_orders) as total_clean_orders,
       (select count(*) from order_item_feed) as total_stg_items,
       (select count(*) from clean_order_items) as total_clean_items
