select category,
  cast(sum(net_revenue) filter (where month = 1) as decimal(38,2)) as month_01,
  cast(sum(net_revenue) filter (where month = 2) as decimal(38,2)) as month_02,
  cast(sum(net_revenue) filter (where month = 3) as decimal(38,2)) as month_03,
  cast(sum(net_revenue) filter (where month = 4) as decimal(38,2)) as month_04,
  cast(sum(net_revenue) filter (where month = 5) as decimal(38,2)) as month_05,
  cast(sum(net_revenue) filter (where month = 6) as decimal(38,2)) as month_06,
  cast(sum(net_revenue) filter (where month = 7) as decimal(38,2)) as month_07,
  cast(sum(net_revenue) filter (where month = 8) as decimal(38,2)) as month_08,
  cast(sum(net_revenue) filter (where month = 9) as decimal(38,2)) as month_09,
  cast(sum(net_revenue) filter (where month = 10) as decimal(38,2)) as month_10,
  cast(sum(net_revenue) filter (where month = 11) as decimal(38,2)) as month_11,
  cast(sum(net_revenue) filter (where month = 12) as decimal(38,2)) as month_12
from sales_analysis group by category
