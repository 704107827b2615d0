with rejected as (
    select count(*) as n from shop_orders
    where status not in ('pending', 'confirmed', 'shipped', 'delivered', 'cancelled')
), offered (table_name, n) as (
    select 'users', count(*) from users
    union all select 'seller_profiles', count(business_name) from users
    union all select 'customer_profiles', count(loyalty_points) from users
    union all select 'categories', count(*) from categories
    union all select 'brands', count(distinct brand_name) from products
    union all select 'products', count(*) from products
    union all select 'product_categories', count(*) from (select unnest(list_distinct(category_ids)) from products)
    union all select 'warehouses', count(distinct warehouse_id) from inventory
    union all select 'inventory', count(*) from inventory
    union all select 'coupons', count(*) from coupons
    union all select 'orders', count(*) from shop_orders
    union all select 'coupon_usage', count(coupon_id) from shop_orders
    union all select 'order_items', count(*) from order_items
    union all select 'payments', count(*) from payments
    union all select 'payment_transactions', count(entry) from (select unnest(attempts) as entry from payments)
    union all select 'ratings', count(*) from feedback where kind = 'rating'
    union all select 'reviews', count(*) from feedback where kind = 'review'
    union all select 'returns', count(*) from order_returns
    union all select 'refunds', count(entry) from (select unnest(refunds) as entry from order_returns)
    union all select 'cart', count(distinct cart_id) from cart_items
    union all select 'cart_items', count(*) from cart_items
), counted as (
    select *, if(table_name = 'orders', (select n from rejected), 0) as rows_rejected from offered
)
select table_name, n - rows_rejected as rows_loaded, rows_rejected from counted
