select seller_id, strftime(shop_orders.created_at, '%Y-%m') as order_month, business_name,
       sum(unit_price * quantity)::decimal(18, 2) as monthly_revenue
from order_items
join shop_orders on shop_orders.id = order_id
join users on users.id = seller_id and business_name is not null
group by all
