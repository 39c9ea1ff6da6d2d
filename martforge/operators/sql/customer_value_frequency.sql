select customer_id, segment, purchase_frequency_monthly, lifetime_value from customer_kpis
