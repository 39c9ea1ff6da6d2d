select * from fact_sales
