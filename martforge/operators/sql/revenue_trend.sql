select case grouping(year, quarter, month, order_date) when 0 then 'day' when 1 then 'month'
            when 3 then 'quarter' when 7 then 'year' else 'all' end as level,
       year, quarter, month, order_date, cast(sum(net_revenue) as decimal(38,2)) as net_revenue
from sales_analysis
group by rollup (year, quarter, month, order_date)
