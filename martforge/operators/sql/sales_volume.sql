select cast(count(distinct order_id) as bigint) as total_orders,
       cast(sum(quantity) as bigint) as total_units_sold,
       cast(count(distinct product_id) as bigint) as total_distinct_products_sold
from valid_fact
