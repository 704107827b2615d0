with requests as (
    select distinct seq, order_id, id, status, requested_at >= created_at + interval 25 hours as is_late
    from request_log left join shop_orders on id = order_id
    where action = 'cancel_order'
), decided as (
    select seq, order_id,
           case
               when id is null then 'Not found'
               when is_late then 'Cannot cancel — 24 hour window has passed'
               when status = 'delivered' then 'Cannot cancel a delivered order'
               when status = 'cancelled' or row_number() over (partition by order_id, is_late order by seq) > 1
               then 'Order is already cancelled'
           end as reason,
           if(reason is null, order_id, null) as cancelled
    from requests
), gains as (
    select order_id, quantity
    from (select distinct on (order_id, product_id) * from order_items order by id)
    join inventory using (product_id)
    where quantity_available is not null
)
select seq, order_id, reason is null as accepted, reason,
       (select count(*) from order_items where order_items.order_id = cancelled) as movements_logged,
       (select count(*) from payments where payments.order_id = cancelled) as payments_refunded,
       (select coalesce(sum(quantity), 0)::bigint from gains where gains.order_id = cancelled) as units_restored
from decided
