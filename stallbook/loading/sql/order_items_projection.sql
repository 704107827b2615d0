select order_id, product_id, quantity, unit_price from order_items
