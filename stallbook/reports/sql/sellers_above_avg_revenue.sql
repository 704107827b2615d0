with revenue as (
    select seller_id, sum((unit_price * 100)::bigint * quantity)::bigint as cents,
           (sum(cents) over ())::bigint as total, count(cents) over () as n
    from order_items semi join shop_orders on shop_orders.id = order_id and status = 'delivered'
    group by seller_id
)
select seller_id, business_name, (cents * 0.01)::decimal(18, 2) as total_revenue,
       ((2 * total + sign(total) * n) // (2 * n) * 0.01)::decimal(18, 2) as platform_avg
from revenue join users on id = seller_id and business_name is not null
where cents::hugeint * n > total
