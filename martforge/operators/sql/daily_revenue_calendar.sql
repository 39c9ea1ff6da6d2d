select d.date_id, d.full_date,
       cast(coalesce(f.net, 0) as decimal(38,2)) as net_revenue,
       cast(coalesce(f.vnet, 0) as decimal(38,2)) as valid_net_revenue,
       cast(coalesce(f.orders, 0) as bigint) as orders
from dim_date d left join (
    select date_id, sum(net_revenue) as net,
           sum(case when status not in ('cancelled', 'returned', 'cancelado', 'devuelto') then net_revenue end) as vnet,
           count(distinct order_id) as orders
    from fact_sales group by date_id) f on d.date_id = f.date_id
