with names as (
    select distinct order_id, business_name as seller_name
    from order_items join users on users.id = seller_id and business_name is not null
)
select order_id, seller_name, email as customer_email, status, total_amount, shop_orders.created_at
from names
join shop_orders on shop_orders.id = order_id
join users on users.id = customer_id
