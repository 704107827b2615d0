with lines as (
    select order_id, seller_id, cast(unit_price * 100 as bigint) * quantity as cents from {order_items} as items
), dated as (
    select id as order_id, trunc(cast(created_at as date), 'month') as month from {orders} as orders
), sales as (
    select seller_id, month, sum(cents) as cents from lines join dated using (order_id) group by all
)
select seller_id, date_format(month, 'yyyy-MM') as order_month, business_name,
       cast(cents * 0.01 as decimal(18, 2)) as monthly_revenue
from sales join {users} as users on users.id = seller_id and business_name is not null
