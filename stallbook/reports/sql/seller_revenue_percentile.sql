with standing as (
    select seller_id, business_name, sum(unit_price * quantity)::decimal(18, 2) as total_revenue,
           rank() over (order by total_revenue nulls first) - 1 as below,
           greatest(count(*) over () - 1, 1) as rivals
    from order_items join users on users.id = seller_id and business_name is not null
    group by seller_id, business_name
)
select seller_id, business_name, total_revenue,
       ((20000 * below + rivals) // (2 * rivals) * 0.01)::decimal(10, 2) as percentile_rank
from standing
