with fates (table_name, is_missing, is_changed) as (
    select 'users', false, business_name is null and (commission_rate is not null or is_verified is not null) from users
    union all select 'categories', false, false from categories
    union all select 'products', false, false from products
    union all select 'inventory', false, (warehouse_name, warehouse_location) is distinct from
        first_value((warehouse_name, warehouse_location)) over (partition by warehouse_id order by product_id)
        from inventory
    union all select 'coupons', false, false from coupons
    union all select 'shop_orders',
        coalesce(status, 'pending') not in ('pending', 'confirmed', 'shipped', 'delivered', 'cancelled'), status is null
        from shop_orders
    union all select 'order_items', false, false from order_items
    union all select 'payments', false, false from payments
    union all select 'feedback', kind not in ('rating', 'review'), case kind
        when 'rating' then coalesce(title, body, is_verified_purchase::text, helpful_votes::text) is not null
        when 'review' then stars is not null or moderation_status is not null
        else false end
        from feedback
    union all select 'order_returns', false, false from order_returns
    union all select 'cart_items', false, (user_id, cart_created_at) is distinct from
        first_value((user_id, cart_created_at)) over (partition by cart_id order by id)
        from cart_items
), tables as (
    select unnest(['users', 'categories', 'products', 'inventory', 'coupons', 'shop_orders', 'order_items', 'payments',
                   'feedback', 'order_returns', 'cart_items']) as table_name
)
select table_name, count(is_missing) as rows_source, count(*) filter (not is_missing) as rows_exported,
       count(*) filter (not is_missing and not is_changed) as rows_equal,
       count(*) filter (is_changed) as rows_changed, count(*) filter (is_missing) as rows_missing
from tables left join fates using (table_name) group by all
