-- The raw files split into fields, their headers, and the records of the accepted ones.
required AS (
    SELECT [
        'order date (DateOrders)', 'shipping date (DateOrders)', 'Days for shipping (real)',
        'Days for shipment (scheduled)', 'Sales', 'Order Profit Per Order', 'Customer Id', 'Segment',
        'cust City', 'order State', 'cust Country', 'Category Name', 'Product Id', 'Department', 'Price',
        'Shipping Mode', 'Order Region', 'Customer Email', 'Customer Password', 'Customer Street',
        'Product Image', 'Product Description', 'Latitude', 'Longitude', 'Order Item Cardprod Id',
        'Order Item Id', 'Product Card Id', 'Order Customer Id'
    ] AS wanted
),
split_lines AS (
    SELECT *, list_transform(
        regexp_extract_all(IF(has_bom, line_text[2:], line_text) || ';', '("(?:[^"]|"")*"|[^;]*);', 1),
        lambda field: IF(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
    ) AS fields
    FROM (
        SELECT *, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
            is_header AND starts_with(line_text, chr(65279)) AS has_bom
        FROM export_lines WHERE line_text <> ''
    )
),
headers AS (
    SELECT file_name, has_bom, fields AS header, wanted, list_has_all(fields, wanted) AS accepted
    FROM split_lines, required WHERE is_header
),
record_cells AS (
    SELECT file_name, line_no, header, wanted, list_transform(fields, lambda field: IF(field IN (
        '', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None',
        'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
    ), NULL, field)) AS cells
    FROM split_lines JOIN headers USING (file_name)
    WHERE accepted AND NOT is_header AND len(fields) <= len(header)
),
records AS (
    SELECT file_name, line_no,
        c[1] AS order_date, c[2] AS shipping_date, c[3] AS days_real, c[4] AS days_scheduled,
        c[5] AS sales_amount, c[6] AS order_profit, c[7] AS customer_id, c[8] AS segment, c[9] AS cust_city,
        c[10] AS order_state, c[11] AS cust_country, c[12] AS category_name, c[13] AS product_id,
        c[14] AS department, c[15] AS price, c[16] AS shipping_mode, c[17] AS order_region,
        c[18] AS customer_email, c[19] AS customer_password, c[20] AS customer_street, c[21] AS product_image,
        c[22] AS product_description, c[23] AS latitude, c[24] AS longitude, c[25] AS order_item_cardprod_id,
        c[26] AS order_item_id, c[27] AS product_card_id, c[28] AS order_customer_id
    FROM (SELECT *, list_transform(wanted, lambda name: cells[list_position(header, name)]) AS c FROM record_cells)
),
typed_records AS (
    SELECT * REPLACE (
        IF(regexp_full_match(customer_id, ' *[+-]?\d+ *'), try_cast(customer_id AS BIGINT), NULL) AS customer_id,
        IF(regexp_full_match(product_id, ' *[+-]?\d+ *'), try_cast(product_id AS BIGINT), NULL) AS product_id
    )
    FROM records
),
deliveries AS (
    SELECT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at) FROM order_line_updates
)
