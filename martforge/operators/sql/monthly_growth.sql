select sales_month, monthly_net_revenue, cumulative_net_revenue, previous_month_revenue,
       case when previous_month_revenue <> 0 then cast(
            sign(cast((monthly_net_revenue - previous_month_revenue) * 1000000 as hugeint)) * sign(previous_month_revenue)
            * ((2 * abs(cast((monthly_net_revenue - previous_month_revenue) * 1000000 as hugeint)) + abs(cast(previous_month_revenue * 100 as hugeint)))
               // (2 * abs(cast(previous_month_revenue * 100 as hugeint)))) * 0.01 as decimal(18,2)) end as mom_growth_pct
from (
    select sales_month, monthly_net_revenue,
           cast(sum(monthly_net_revenue) over (order by sales_month rows between unbounded preceding and current row) as decimal(38,2)) as cumulative_net_revenue,
           cast(lag(monthly_net_revenue) over (order by sales_month) as decimal(38,2)) as previous_month_revenue
    from (select strftime(order_date, '%Y-%m') as sales_month, cast(sum(net_revenue) as decimal(38,2)) as monthly_net_revenue
          from valid_fact group by 1))
order by sales_month
