, versions as (
    select _key as order_id, loaded_at, coalesce(lower(nullif(trim(status, ' '), '')), 'desconocido') as status
    from (select *, row_number() over (
              partition by _key, loaded_at
              order by customer_id nulls last, first_name nulls last, last_name nulls last, email nulls last,
                       city nulls last, country nulls last, signup_date nulls last, segment nulls last,
                       order_date nulls last, status nulls last, discount_pct nulls last, order_id nulls last) as place
          from o_keyed)
    where place = 1
), begun as (
    select * from (select *, lag(status) over (partition by order_id order by loaded_at) as previous_status from versions)
    where previous_status is distinct from status
), timed as (
    select *, lag(loaded_at) over (partition by order_id order by loaded_at) as since from begun
)
select order_id, loaded_at as changed_at, previous_status, status,
       cast((epoch_us(loaded_at) - epoch_us(since)) // 86400000000 as integer) as days_in_previous
from timed where previous_status is not null
