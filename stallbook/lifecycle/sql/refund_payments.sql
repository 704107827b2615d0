with requests as (
    select distinct seq, payment_id, amount, shop_orders.id, payments.status,
           coalesce(amount > total_amount, false) as is_excessive
    from request_log
    left join payments on payments.id = payment_id
    left join shop_orders on shop_orders.id = payments.order_id
    where action = 'refund_payment'
), decided as (
    select *, min(seq) filter (amount > 0 and not is_excessive) over (partition by payment_id) as winner,
           case
               when coalesce(amount, 0) <= 0 then 'Invalid request'
               when id is null then 'Not found'
               when status is distinct from 'success' or seq > winner
               then 'Payment must be in success status to refund'
               when is_excessive then 'Refund amount cannot exceed original payment amount'
           end as reason
    from requests
)
select seq, payment_id, reason is null as accepted, reason, if(accepted, amount, null) as refund_amount
from decided
