select customer_id, email, sum(total_amount)::decimal(18, 2) as lifetime_spend,
       dense_rank() over (order by lifetime_spend desc nulls last) as spend_rank
from shop_orders join users on users.id = customer_id and status = 'delivered'
group by customer_id, email
