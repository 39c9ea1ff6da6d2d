select * from dim_date
