select id as customer_id, email, created_at
from users anti join shop_orders on shop_orders.customer_id = users.id
where role = 'customer'
