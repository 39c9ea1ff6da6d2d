select units_rank, product_id, product_name, category, total_units from (
    select cast(dense_rank() over (order by sum(quantity) desc) as integer) as units_rank,
           product_id, any_value(product_name) as product_name, any_value(category) as category,
           cast(sum(quantity) as bigint) as total_units
    from sales_analysis group by product_id)
where units_rank <= 5
