SELECT * EXCLUDE (
    customer_email, customer_password, customer_street, product_image, product_description, latitude, longitude,
    order_item_cardprod_id, order_item_id, product_card_id, order_customer_id
)
FROM order_lines
