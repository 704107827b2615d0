with months as (
    select distinct customer_id, year(created_at), month(created_at)
    from shop_orders where created_at >= timestamp '2025-09-15 12:00:00'
)
select customer_id, email, count(*) as months_active
from months join users on id = customer_id and role = 'customer'
group by all having months_active = 6
