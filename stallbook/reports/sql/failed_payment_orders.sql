with failed as (select *, unnest(attempts) as attempt from payments where status = 'failed')
select order_id, failed.id as payment_id, email as customer_email, shop_orders.status as order_status,
       total_amount, method as payment_method, failed.status as payment_status,
       attempt.attempt_number, attempt.response_code, attempt.attempted_at
from failed
join shop_orders on shop_orders.id = order_id
join users on users.id = customer_id
where attempt is not null
