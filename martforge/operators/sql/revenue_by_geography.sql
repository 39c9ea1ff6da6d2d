select country, city, cast(sum(net_revenue) as decimal(38,2)) as net_revenue from sales_analysis group by country, city
