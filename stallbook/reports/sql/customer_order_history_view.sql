with paid as (
    select * from (select id, unnest(refunds) as refund from order_returns) where refund is not null
), returned as (
    select order_id, 'Returned' as label, refund.amount as refund_amount
    from order_returns left join paid using (id)
)
select shop_orders.id as order_id, email as customer_email, shop_orders.status as order_status, total_amount,
       shop_orders.created_at, method as payment_method, payments.status as payment_status,
       coalesce(label, 'No Return') as return_status, refund_amount
from shop_orders
join users on users.id = customer_id
left join payments on payments.order_id = shop_orders.id
left join returned on returned.order_id = shop_orders.id
