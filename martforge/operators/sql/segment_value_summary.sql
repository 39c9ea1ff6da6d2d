select segment, cast(count(*) as bigint) as customers,
       cast(sum(lifetime_value) as decimal(38,2)) as total_lifetime_value,
       cast(sign(cast(sum(lifetime_value) * 100 as hugeint))
            * ((2 * abs(cast(sum(lifetime_value) * 100 as hugeint)) + count(*)) // (2 * count(*))) * 0.01 as decimal(18,2)) as avg_lifetime_value,
       cast(sum(total_orders) as bigint) as total_orders
from customer_kpis group by segment
