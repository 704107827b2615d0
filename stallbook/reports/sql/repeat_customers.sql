select customer_id, email, count(*) filter (status = 'delivered') as completed_orders
from shop_orders join users on users.id = customer_id
group by all having completed_orders > 5
