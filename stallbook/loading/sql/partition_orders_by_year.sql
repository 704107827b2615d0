select * exclude (coupon_id) replace (created_at::date as created_at, null::date as delivered_at),
       if(year(created_at) > 2026, 'p_future', 'p' || greatest(year(created_at), 2024)) as partition_name
from shop_orders
where status is null or status in ('pending', 'confirmed', 'shipped', 'delivered', 'cancelled')
