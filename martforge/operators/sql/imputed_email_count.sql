select count(*) filter (where email like '%@sindatos.com') as emails_imputados from clean_orders
