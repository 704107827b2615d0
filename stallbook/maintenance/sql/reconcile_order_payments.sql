with ids as (
    select id as order_id from shop_orders
    union select order_id from payments
    union select order_id from order_returns
), paid as (
    select order_id, count(*) filter (status = 'success') as successes, count(*) filter (status = 'refunded') as refunds
    from payments group by all
), paid_back as (
    select order_id, sum(refund.amount) as amount
    from (select order_id, unnest(refunds) as refund from order_returns) group by all
), figures as (
    select order_id, status as order_status, total_amount, coalesce(successes, 0) as successful_payments,
           coalesce(refunds, 0) as refunded_payments, coalesce(amount, 0)::decimal(18, 2) as refunded_amount,
           id is null as unknown_order
    from ids left join paid using (order_id) left join paid_back using (order_id) left join shop_orders on id = order_id
)
select *,
       (order_status in ('confirmed', 'shipped', 'delivered') and successful_payments + refunded_payments = 0) is true
           as unpaid,
       successful_payments > 1 as paid_twice,
       (order_status = 'cancelled' and successful_payments > 0) is true as cancelled_but_paid,
       refunded_amount > 0 and successful_payments + refunded_payments = 0 as refund_without_payment,
       (refunded_amount > 0 and refunded_amount > total_amount) is true as over_refunded
from figures
