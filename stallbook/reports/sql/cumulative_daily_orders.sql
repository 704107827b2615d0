select created_at::date as order_date, count(*) as daily_orders,
       (sum(count(*)) over (order by order_date))::bigint as cumulative_orders
from shop_orders group by order_date
