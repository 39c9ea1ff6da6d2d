, baskets as (
    select distinct order_id, product_id from valid_fact where product_id is not null
), per_product as (
    select product_id, count(*) as n from baskets group by product_id
)
select a.product_id as product_a, b.product_id as product_b, count(*) as orders_together,
       any_value(pa.n) as orders_a, any_value(pb.n) as orders_b,
       count(*) * cast((select count(distinct order_id) from baskets) as double)
           / (any_value(pa.n) * cast(any_value(pb.n) as double)) as lift
from baskets a
join baskets b on a.order_id = b.order_id and a.product_id < b.product_id
join per_product pa on pa.product_id = a.product_id
join per_product pb on pb.product_id = b.product_id
group by a.product_id, b.product_id
