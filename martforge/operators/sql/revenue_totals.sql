select cast(sum(gross_revenue) as decimal(38,2)) as total_gross_revenue,
       cast(sum(discount_amount) as decimal(38,2)) as total_discount_amount,
       cast(sum(net_revenue) as decimal(38,2)) as total_net_revenue,
       cast(sum(case when status in ('cancelled', 'returned', 'cancelado', 'devuelto') then 0 else net_revenue end) as decimal(38,2)) as net_revenue_valid_orders
from fact_sales
