with days as (
    select created_at::date as order_date, sum(total_amount)::decimal(18, 2) as daily_revenue
    from shop_orders group by all
), weeks as (
    select *, (sum(daily_revenue) over week * 100)::bigint as total, count(daily_revenue) over week as n
    from days window week as (order by order_date rows 6 preceding)
)
select order_date, daily_revenue,
       ((2 * total + sign(total) * n) // (2 * n) * 0.01)::decimal(18, 2) as rolling_7day_avg
from weeks
