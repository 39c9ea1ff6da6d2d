select case when count(*) > 0 then cast(sign(cast(sum(order_net_revenue) * 100 as hugeint))
            * ((2 * abs(cast(sum(order_net_revenue) * 100 as hugeint)) + count(*)) // (2 * count(*))) * 0.01
            as decimal(18,2)) end as avg_order_value
from order_totals
