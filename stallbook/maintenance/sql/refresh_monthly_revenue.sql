with lines as (
    select seller_id, strftime(created_at, '%Y-%m') as order_month, unit_price * quantity as revenue,
           created_at < timestamp '2026-02-20' as is_early
    from order_items join shop_orders on shop_orders.id = order_id
    where seller_id is not null
)
select seller_id, order_month, sum(revenue)::decimal(18, 2) as monthly_revenue,
       (sum(revenue) filter (is_early))::decimal(18, 2) as previous_revenue,
       case when bool_and(is_early) then 'unchanged' when bool_or(is_early) then 'updated' else 'inserted' end
           as change_kind
from lines group by all
