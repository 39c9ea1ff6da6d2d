select strftime(order_date, '%Y-%m') as sales_month, cast(sum(net_revenue) as decimal(38,2)) as monthly_net_revenue
from valid_fact group by 1
