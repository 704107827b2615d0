select order_items.id as order_item_id, order_id, customer_id
from order_items join shop_orders on shop_orders.id = order_id and status = 'delivered'
