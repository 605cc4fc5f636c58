WITH closing AS (
    SELECT * FROM clean_lines WHERE product_id IS NOT NULL AND price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, order_day ORDER BY order_ts DESC, line_no DESC) = 1
),
starts AS (
    SELECT product_id, order_day AS change_date, lag(order_day) OVER by_day AS previous_date,
        lag(price) OVER by_day AS old_price, price AS new_price
    FROM closing WINDOW by_day AS (PARTITION BY product_id ORDER BY order_day)
    QUALIFY old_price IS DISTINCT FROM new_price
)
SELECT *, (change_date - lag(change_date) OVER (PARTITION BY product_id ORDER BY change_date))::INT AS days_held
FROM starts QUALIFY days_held IS NOT NULL
