-- Spark cannot split a hot key on the right of a left join. So where an order has more than 256 payments or returns,
-- they are dealt into 256 lanes by their ids, and the order meets each pair of lanes in a task of its own. All other
-- orders have a single pair. Both joins have the same key, so the orders are not shuffled again between them.
with crowded as (
    select order_id, if(count_if(is_payment) > 256, 256, 1) as payment_lanes,
           if(count_if(not is_payment) > 256, 256, 1) as return_lanes
    from (
        select order_id, true as is_payment from {payments} as payments
        union all
        select order_id, false from {returns} as returns
    )
    group by order_id
    having payment_lanes > 1 or return_lanes > 1
), paid as (
    select /*+ broadcast(crowded) */ order_id, pmod(xxhash64(id), coalesce(payment_lanes, 1)) as payment_lane,
           explode(sequence(0L, coalesce(return_lanes, 1) - 1L)) as return_lane, true as has_payment,
           method as payment_method, status as payment_status
    from {payments} as payments left join crowded using (order_id)
), refunded as (
    {exported_refunds}
    select return_id, amount from {refunds} as refunds
), returned as (
    select /*+ broadcast(crowded) */ order_id, pmod(xxhash64(return_id), coalesce(return_lanes, 1)) as return_lane,
           explode(sequence(0L, coalesce(payment_lanes, 1) - 1L)) as payment_lane, return_id, amount
    from (select order_id, id as return_id from {returns} as returns)
    left join refunded using (return_id)
    left join crowded using (order_id)
), placed as (
    select /*+ broadcast(crowded) */ orders.id as order_id, email as customer_email, orders.status as order_status,
           total_amount, orders.created_at, coalesce(payment_lanes, 1) as payment_lanes,
           coalesce(return_lanes, 1) as return_lanes
    from {orders} as orders
    join {users} as users on users.id = orders.customer_id
    left join crowded on crowded.order_id = orders.id
), placed_by_lane as (
    select *
    from placed
    lateral view explode(sequence(0L, payment_lanes - 1L)) as payment_lane
    lateral view explode(sequence(0L, return_lanes - 1L)) as return_lane
)
select order_id, customer_email, order_status, total_amount, created_at, payment_method, payment_status,
       if(return_id is null, 'No Return', 'Returned') as return_status, amount as refund_amount
from placed_by_lane
left join paid using (order_id, payment_lane, return_lane)
left join returned using (order_id, payment_lane, return_lane)
where (payment_lanes = 1 or has_payment) and (return_lanes = 1 or return_id is not null)
