select id, name, base_price, status from products anti join order_items on product_id = products.id
