select (select count(*) from order_feed) as total_stg_orders,
       (select count(*) from order_item_feed) as total_stg_order_items
