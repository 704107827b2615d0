select seller_id, strftime(created_at, '%Y-%m') as order_month,
       sum(unit_price * quantity)::decimal(18, 2) as monthly_revenue, count(*) as line_count
from order_items join shop_orders on shop_orders.id = order_id
where seller_id is not null
group by all
