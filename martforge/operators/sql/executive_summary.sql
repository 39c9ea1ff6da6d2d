select cast(sum(net_revenue) as decimal(38,2)) as net_revenue,
       cast(count(distinct order_id) as bigint) as total_orders,
       case when count(distinct order_id) > 0 then cast(sum(net_revenue) as double) / count(distinct order_id) end as avg_order_value,
       case when count(distinct order_id) > 0 then cast(count(distinct case when is_valid_sale = 0 then order_id end) as double) / count(distinct order_id) end as cancellation_rate
from sales_analysis
