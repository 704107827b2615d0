with months as (
    select seller_id, strftime(shop_orders.created_at, '%Y-%m') as order_month, business_name,
           sum(unit_price * quantity)::decimal(18, 2) as monthly_revenue
    from order_items
    join shop_orders on shop_orders.id = order_id
    join users on users.id = seller_id and business_name is not null
    group by all
), steps as (
    select *, (lag(monthly_revenue) over history * 100)::bigint as base,
           (monthly_revenue * 100)::bigint - base as gain
    from months window history as (partition by seller_id order by order_month)
)
select * exclude (base, gain),
       ((20000 * gain + sign(gain) * abs(base)) // nullif(2 * base, 0) * 0.01)::decimal(18, 2) as growth_percentage
from steps
