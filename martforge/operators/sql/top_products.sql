select * from (
    select cast(dense_rank() over (order by s.units desc) as integer) as sales_rank,
           p.product_id, p.product_name, p.category,
           cast(s.units as bigint) as total_units_sold, cast(s.net as decimal(38,2)) as total_net_revenue
    from (select product_id, sum(quantity) as units, sum(net_revenue) as net from valid_fact group by product_id) s
    join dim_products p on s.product_id = p.product_id)
where sales_rank <= 5
order by sales_rank, product_id
