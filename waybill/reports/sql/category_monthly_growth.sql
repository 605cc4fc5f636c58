WITH months AS (
    SELECT [category_name] AS category, date_trunc('month', order_ts) AS opens, sum(sales_value) AS sales
    FROM clean_lines WHERE sales_value IS NOT NULL GROUP BY ALL
)
SELECT m.category[1] AS category_name, strftime(m.opens, '%Y-%m') AS order_month, m.sales AS total_sales,
    month_ago.sales AS previous_month_sales, year_ago.sales AS previous_year_sales,
    IF(year_ago.sales >= 0.005, m.sales / year_ago.sales, NULL) AS yearly_ratio,
    sum(m.sales) OVER (PARTITION BY m.category, year(m.opens) ORDER BY m.opens) AS year_to_date
FROM months m
LEFT JOIN months month_ago ON month_ago.category = m.category AND month_ago.opens = m.opens - INTERVAL 1 MONTH
LEFT JOIN months year_ago ON year_ago.category = m.category AND year_ago.opens = m.opens - INTERVAL 1 YEAR
