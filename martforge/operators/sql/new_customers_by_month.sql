select strftime(first_order_date, '%Y-%m') as first_order_month,
       cast(count(*) as bigint) as new_customers,
       cast(sum(lifetime_value) as decimal(38,2)) as cohort_lifetime_value,
       cast(sum(total_orders) as bigint) as cohort_orders
from customer_kpis group by 1
