with decided as (
    select distinct seq, request_log.order_id, total_amount, order_items.product_id, order_items.quantity,
           case
               when shop_orders.id is null or order_items.id is null then 'Not found'
               when requested_at::date - delivered_at::date > 7
               then 'Return window has expired — must be within 7 days of delivery'
           end as reason
    from request_log
    left join shop_orders on shop_orders.id = request_log.order_id
    left join order_items on order_items.id = order_item_id and order_items.order_id = request_log.order_id
    where action = 'process_return'
), queue as (
    select order_id, id as payment_id, row_number() over (partition by order_id order by id) as turn
    from payments where status = 'success'
), details as (
    select seq, (select coalesce(max(id), 0) from order_returns) + row_number() over (order by seq) as return_id,
           total_amount as refund_amount, payment_id, quantity, warehouse_id
    from (select *, row_number() over (partition by order_id order by seq) as turn from decided where reason is null)
    left join queue using (order_id, turn)
    left join (select product_id, min(warehouse_id) as warehouse_id from inventory group by all) using (product_id)
)
select seq, reason is null as accepted, reason, details.* exclude (seq) from decided left join details using (seq)
