select id as order_id, row_number() over (order by id) as payment_id,
       case
           when status in ('confirmed', 'shipped', 'delivered') then 'success'
           when status = 'cancelled' then 'failed'
           else 'pending'
       end as payment_status,
       1 as attempt_number, payment_status as attempt_status,
       if(payment_status = 'success', format('INV-{}-{}', order_id, payment_id), null) as invoice_number
from shop_orders
