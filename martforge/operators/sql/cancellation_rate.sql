select cast(count(*) as bigint) as total_orders,
       cast(count(*) filter (where status in ('cancelled', 'returned', 'cancelado', 'devuelto')) as bigint) as cancelled_or_returned_orders,
       case when count(*) > 0 then cast(((2 * cast(count(*) filter (where status in ('cancelled', 'returned', 'cancelado', 'devuelto')) * 10000 as hugeint) + count(*))
            // (2 * count(*))) * 0.01 as decimal(18,2)) end as cancellation_rate_pct
from (select distinct order_id, status from fact_sales)
