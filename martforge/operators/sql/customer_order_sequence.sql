select o.customer_id, o.order_id, o.order_date, o.status,
       cast(row_number() over w as integer) as order_seq,
       cast(o.order_date - lag(o.order_date) over w as integer) as days_since_previous,
       cast(coalesce(t.order_net_revenue, 0) as decimal(38,2)) as order_net_revenue
from clean_orders o left join order_totals t on o.order_id = t.order_id
where o.customer_id is not null
window w as (partition by o.customer_id order by o.order_date, o.order_id)
