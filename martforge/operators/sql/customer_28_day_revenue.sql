, days as (
    select o.customer_id, o.order_date, count(*) as n, sum(coalesce(t.order_net_revenue, 0)) as revenue
    from clean_orders o left join order_totals t on t.order_id = o.order_id
    where o.customer_id is not null group by all
)
select d.customer_id, d.order_date, cast(sum(p.n) as bigint) as orders_28_days,
       cast(sum(p.revenue) as decimal(38,2)) as revenue_28_days
from days d join days p on p.customer_id = d.customer_id and p.order_date between d.order_date - 27 and d.order_date
group by d.customer_id, d.order_date
