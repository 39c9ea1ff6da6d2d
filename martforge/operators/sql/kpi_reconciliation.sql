, k as (
    select (select cast(sum(net_revenue) as decimal(38,2)) from fact_sales) as kpi_net,
           (select cast(sum(net_revenue) as decimal(38,2)) from sales_analysis) as m_net,
           (select count(*) from (select distinct order_id, status from fact_sales)) as kpi_orders,
           (select count(distinct order_id) from sales_analysis) as m_orders,
           (select count(*) filter (where status in ('cancelled', 'returned', 'cancelado', 'devuelto')) from (select distinct order_id, status from fact_sales)) as kpi_bad,
           (select count(distinct case when is_valid_sale = 0 then order_id end) from sales_analysis) as m_bad,
           (select sum(order_net_revenue) from order_totals) as aov_sum,
           (select count(*) from order_totals) as aov_n,
           (select sum(net_revenue) from sales_analysis where is_valid_sale = 1) as v_sum,
           (select count(distinct order_id) from sales_analysis where is_valid_sale = 1) as v_n
), r as (
    select 'net_revenue' as check_name, kpi_net as kpi_value, m_net as measure_value from k
    union all select 'total_orders', cast(kpi_orders as decimal(38,2)), cast(m_orders as decimal(38,2)) from k
    union all select 'cancellation_rate',
        case when kpi_orders > 0 then cast(((2 * cast(kpi_bad * 10000 as hugeint) + kpi_orders) // (2 * kpi_orders)) * 0.01 as decimal(38,2)) end,
        case when m_orders > 0 then cast(((2 * cast(m_bad * 10000 as hugeint) + m_orders) // (2 * m_orders)) * 0.01 as decimal(38,2)) end from k
    union all select 'aov_valid',
        case when aov_n > 0 then cast(sign(cast(aov_sum * 100 as hugeint)) * ((2 * abs(cast(aov_sum * 100 as hugeint)) + aov_n) // (2 * aov_n)) * 0.01 as decimal(38,2)) end,
        case when v_n > 0 then cast(sign(cast(v_sum * 100 as hugeint)) * ((2 * abs(cast(v_sum * 100 as hugeint)) + v_n) // (2 * v_n)) * 0.01 as decimal(38,2)) end from k
)
select check_name, kpi_value, measure_value,
       coalesce(kpi_value = measure_value, kpi_value is null and measure_value is null) as matches
from r
