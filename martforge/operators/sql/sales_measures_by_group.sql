select country, category,
       cast(sum(net_revenue) as decimal(38,2)) as net_revenue,
       cast(count(distinct order_id) as bigint) as total_orders,
       cast(sum(net_revenue) as double) / count(distinct order_id) as avg_order_value,
       cast(count(distinct case when is_valid_sale = 0 then order_id end) as double) / count(distinct order_id) as cancellation_rate
from sales_analysis group by country, category
