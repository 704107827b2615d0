select * exclude (min_order_value) from coupons anti join shop_orders on coupon_id = coupons.id
