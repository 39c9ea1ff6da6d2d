select * from sales_analysis
