select * exclude (coupon_id) replace (coalesce(status, 'pending') as status),
       coalesce(status in ('pending', 'confirmed', 'shipped', 'delivered', 'cancelled'), true) as loaded
from shop_orders
