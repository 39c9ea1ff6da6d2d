select customer_id, first_name, last_name, segment, lifetime_value, avg_order_value from customer_kpis
