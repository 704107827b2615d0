select shop_orders.id as order_id, customer_id, email, total_amount, shop_orders.created_at,
       row_number() over (partition by customer_id order by shop_orders.created_at, shop_orders.id)
           as order_sequence,
       if(order_sequence = 1, 'First Order', 'Subsequent Order') as order_label
from shop_orders join users on users.id = customer_id
