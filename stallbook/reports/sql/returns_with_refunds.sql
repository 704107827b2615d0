with paid as (select * from (select id, unnest(refunds) as refund from order_returns) where refund is not null)
select order_returns.id as return_id, order_returns.order_id, email as customer_email, name as product_name,
       reason_code, item_condition, refund.amount as refund_amount, refund.method as refund_method
from order_returns
left join paid using (id)
join users on users.id = customer_id
join order_items on order_items.id = order_item_id
join products on products.id = product_id
where order_returns.order_id in (select id from shop_orders)
