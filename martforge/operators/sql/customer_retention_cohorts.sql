, placed as (
    select o.customer_id, year(o.order_date) * 12 + month(o.order_date) as month,
           min(o.order_date) over (partition by o.customer_id) as first_day, coalesce(t.order_net_revenue, 0) as revenue
    from clean_orders o left join order_totals t on t.order_id = o.order_id
    where o.customer_id is not null
), sizes as (
    select strftime(first_day, '%Y-%m') as first_order_month, count(distinct customer_id) as size from placed group by all
), active as (
    select strftime(first_day, '%Y-%m') as first_order_month,
           cast(month - (year(first_day) * 12 + month(first_day)) as integer) as months_since_first,
           count(distinct customer_id) as active_customers, sum(revenue) as revenue
    from placed group by all
)
select first_order_month, months_since_first, active_customers,
       cast(((20000 * active_customers + size) // (2 * size)) * 0.01 as decimal(18,2)) as retention_pct,
       cast(revenue as decimal(38,2)) as net_revenue
from active join sizes using (first_order_month)
