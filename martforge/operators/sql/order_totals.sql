select * from order_totals
