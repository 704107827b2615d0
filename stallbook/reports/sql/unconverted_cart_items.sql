select cart_items.id as cart_item_id, email as customer_email, name as product_name, quantity, added_at,
       (date '2026-03-15' - added_at::date)::int as cart_age_days
from cart_items
anti join shop_orders on customer_id = user_id and shop_orders.created_at >= added_at
join users on users.id = user_id
join products on products.id = product_id
