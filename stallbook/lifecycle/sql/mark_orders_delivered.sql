with requests as (
    select distinct seq, order_id, requested_at from request_log where action = 'mark_order_delivered'
), decided as (
    select seq, order_id, requested_at, total_amount,
           case
               when id is null then 'Not found'
               when status is distinct from 'shipped' or seq > min(seq) over (partition by order_id)
               then 'Order must be in shipped status to mark as delivered'
           end as reason
    from requests left join shop_orders on id = order_id
), paid as (
    select order_id as paid_order, min(id) as payment_id from payments where status = 'success' group by all
)
select seq, order_id, reason is null as accepted, reason, if(accepted, requested_at, null) as delivered_at,
       payment_id, 'INV-' || paid_order || '-' || (epoch_us(requested_at) // 1000000) as invoice_number,
       if(payment_id is null, null, round(total_amount * 0.18, 2))::decimal(10, 2) as tax_amount,
       if(payment_id is null, null, total_amount) as invoice_total
from decided left join paid on paid_order = order_id and reason is null
