-- The typed lines of one source of order lines, and the clean ones among them.
staged_$name AS (
    SELECT * EXCLUDE (
            times, numbers, order_date, shipping_date, sales_amount, order_profit, customer_email,
            customer_password, customer_street, product_image, product_description, latitude, longitude,
            order_item_cardprod_id, product_card_id, order_customer_id
        ) REPLACE (numbers[1] AS days_real, numbers[2] AS days_scheduled, numbers[5] AS price),
        times[1] AS order_ts, times[2] AS shipping_ts, numbers[3] AS sales_value, numbers[4] AS profit_value,
        numbers[1] - numbers[2] AS shipping_delay, coalesce(numbers[1] > numbers[2], false) AS is_late,
        strftime(times[1], '%Y-%m') AS order_month
    FROM (
        SELECT *,
            list_transform([order_date, shipping_date], lambda cell: CASE
                WHEN contains(cell, '0000') THEN NULL
                WHEN regexp_full_match(cell, '\d\d?/\d\d?/\d{4} \d\d?:\d\d') THEN try_strptime(cell, '%m/%d/%Y %H:%M')
                WHEN regexp_full_match(cell, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                    THEN try_strptime(cell, '%Y-%m-%d %H:%M:%S')
                WHEN regexp_full_match(cell, '\d{4}-\d\d-\d\d') THEN try_strptime(cell, '%Y-%m-%d')
            END) AS times,
            list_transform([days_real, days_scheduled, sales_amount, order_profit, price::VARCHAR], lambda cell: CASE
                WHEN regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                    AND isfinite(try_cast(cell AS DOUBLE)) THEN try_cast(cell AS DOUBLE)
            END) AS numbers
        FROM $source
    )
),
clean_$name AS (
    SELECT *, order_ts::DATE AS order_day FROM staged_$name WHERE order_ts IS NOT NULL AND shipping_ts IS NOT NULL
)
