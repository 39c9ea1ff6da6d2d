select * from customer_kpis
