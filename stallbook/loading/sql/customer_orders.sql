select id, total_amount, created_at, row_number() over (order by created_at desc, id) as list_position
from shop_orders
where customer_id = (select min(customer_id) from shop_orders)
