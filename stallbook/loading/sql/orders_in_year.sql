select * exclude (coupon_id) replace (created_at::date as created_at, null::date as delivered_at)
from shop_orders
where created_at >= timestamp '2025-01-01' and created_at < timestamp '2026-01-01'
  and (status is null or status in ('pending', 'confirmed', 'shipped', 'delivered', 'cancelled'))
