select shop_orders.id as order_id, customer_id, email, shop_orders.created_at as this_order_date,
       lead(this_order_date) over (partition by customer_id order by this_order_date, order_id)
           as next_order_date,
       (next_order_date::date - this_order_date::date)::int as days_until_next_order
from shop_orders join users on users.id = customer_id
