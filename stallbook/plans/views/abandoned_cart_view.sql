with carts as (
    select cart_id, user_id, cart_created_at, count(*) as item_count,
           sum(cast(base_price * 100 as bigint) * quantity) as cents
    from {cart_items} as items join {products} as products on products.id = product_id
    where cart_created_at < timestamp_ntz '{as_of}' - interval 24 hours
    group by all
)
select cart_id, user_id, cart_created_at, email as customer_email, item_count,
       cast(cents * 0.01 as decimal(18, 2)) as total_cart_value,
       datediff(timestamp_ntz '{as_of}', cart_created_at) as cart_age_days
from carts join {users} as users on users.id = user_id
