select category, category_rank, product_id, product_name, total_units_sold, total_net_revenue from (
    select p.category, cast(dense_rank() over (partition by p.category order by s.units desc) as integer) as category_rank,
           p.product_id, p.product_name,
           cast(s.units as bigint) as total_units_sold, cast(s.net as decimal(38,2)) as total_net_revenue
    from (select product_id, sum(quantity) as units, sum(net_revenue) as net from valid_fact group by product_id) s
    join dim_products p on s.product_id = p.product_id)
where category_rank <= 5
