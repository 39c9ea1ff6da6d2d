select product_id, unit_price, min(order_date) as first_order_date, max(order_date) as last_order_date,
       cast(count(*) as bigint) as lines, cast(sum(quantity) as bigint) as units
from fact_sales group by product_id, unit_price
