, lines as (
    select * from fact_sales where product_id is not null
), ranked as (
    select d.product_id, d.order_date, p.unit_price, p.order_date as previous_date,
           row_number() over (partition by d.product_id, d.order_date
                              order by p.order_date desc, p.order_item_id desc) as place
    from (select distinct product_id, order_date from lines) d
    join lines p on p.product_id = d.product_id and p.order_date < d.order_date and p.unit_price > 0
)
select l.order_item_id, l.product_id, l.order_date, l.unit_price, r.unit_price as previous_price, r.previous_date,
       cast(l.unit_price - r.unit_price as decimal(11,2)) as price_change
from lines l
left join ranked r on r.product_id = l.product_id and r.order_date = l.order_date and r.place = 1
