select cart_id, user_id, cart_created_at, email as customer_email, count(*) as item_count,
       sum(base_price * quantity)::decimal(18, 2) as total_cart_value,
       (date '2026-03-15' - cart_created_at::date)::int as cart_age_days
from cart_items join users on users.id = user_id join products on products.id = product_id
where cart_created_at < timestamp '2026-03-14 12:00:00'
group by all
