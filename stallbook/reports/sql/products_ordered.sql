select id, name, base_price, status from products semi join order_items on product_id = products.id
