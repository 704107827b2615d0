with spans as (
    select customer_id, min(created_at) as first_order_date, max(created_at) as latest_order_date,
           count(*) as total_orders
    from shop_orders group by all
)
select shop_orders.id as order_id, customer_id, email, first_order_date, latest_order_date, total_orders
from shop_orders join spans using (customer_id) join users on users.id = customer_id
