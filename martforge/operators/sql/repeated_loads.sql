, loads as (
    select loaded_at, count(*) as rows,
           list_sort(list(concat_ws(chr(31),
               coalesce('=' || order_id, '~'), coalesce('=' || customer_id, '~'), coalesce('=' || first_name, '~'),
               coalesce('=' || last_name, '~'), coalesce('=' || email, '~'), coalesce('=' || city, '~'),
               coalesce('=' || country, '~'), coalesce('=' || signup_date, '~'), coalesce('=' || segment, '~'),
               coalesce('=' || order_date, '~'), coalesce('=' || status, '~'), coalesce('=' || discount_pct, '~')))) as content
    from order_feed group by loaded_at
)
select loaded_at, cast(rows as bigint) as rows, repeat_of
from (select loaded_at, rows, min(loaded_at) over (partition by content) as repeat_of from loads)
where loaded_at > repeat_of
