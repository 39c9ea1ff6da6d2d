, o_delay as (
    select cast(loaded_at as date) as load_date,
           case when regexp_full_match(trim(order_date, ' '), '(?s)([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([ T].*)?') then
               [cast(regexp_extract(trim(order_date, ' '), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 1) as integer),
                cast(regexp_extract(trim(order_date, ' '), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 2) as integer),
                cast(regexp_extract(trim(order_date, ' '), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 3) as integer)] end as p
    from order_feed
), o_days as (
    select load_date,
           load_date - case when p[1] >= 1 and p[2] between 1 and 12
                                 and p[3] between 1 and day(last_day(make_date(p[1], p[2], 1)))
                            then make_date(p[1], p[2], p[3]) end as delay
    from o_delay
)
select load_date, cast(count(*) as bigint) as staged_rows,
       cast(count(*) filter (where delay > 7) as bigint) as late_rows,
       cast(max(delay) as integer) as max_delay_days
from o_days group by load_date
