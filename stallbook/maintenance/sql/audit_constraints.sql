with checks (table_name, total_rows, violations) as (
    select 'users', count(*), map {'id not null': count(*) - count(id), 'id unique': count(id) - count(distinct id)}
    from users
    union all
    select 'categories', count(*),
           map {'id not null': count(*) - count(id), 'id unique': count(id) - count(distinct id)}
    from categories
    union all
    select 'products', count(*), map {'id not null': count(*) - count(id), 'id unique': count(id) - count(distinct id)}
    from products
    union all
    select 'inventory', count(*), map {
        'product_id not null': count(*) - count(product_id),
        'warehouse_id not null': count(*) - count(warehouse_id),
        'product_id, warehouse_id unique':
            count(product_id || '/' || warehouse_id) - count(distinct product_id || '/' || warehouse_id),
        'stock not negative': count(*) filter (quantity_available < 0)
    }
    from inventory
    union all
    select 'coupons', count(*), map {
        'id not null': count(*) - count(id),
        'id unique': count(id) - count(distinct id),
        'uses within cap': count(*) filter (used_count > max_uses)
    }
    from coupons
    union all
    select 'shop_orders', count(*), map {
        'id not null': count(*) - count(id),
        'id unique': count(id) - count(distinct id),
        'customer_id not null': count(*) - count(customer_id),
        'created_at not null': count(*) - count(created_at),
        'known status': count(*) filter (status not in ('pending', 'confirmed', 'shipped', 'delivered', 'cancelled'))
    }
    from shop_orders
    union all
    select 'order_items', count(*), map {
        'id not null': count(*) - count(id),
        'id unique': count(id) - count(distinct id),
        'order_id not null': count(*) - count(order_id),
        'product_id not null': count(*) - count(product_id)
    }
    from order_items
    union all
    select 'payments', count(*), map {
        'id not null': count(*) - count(id),
        'id unique': count(id) - count(distinct id),
        'order_id not null': count(*) - count(order_id)
    }
    from payments
    union all
    select 'feedback', count(*), map {
        'id not null': count(*) - count(id),
        'id unique': count(id) - count(distinct id),
        'kind not null': count(*) - count(kind),
        'product_id not null': count(*) - count(product_id),
        'one to five stars': count(*) filter (stars not between 1 and 5)
    }
    from feedback
    union all
    select 'order_returns', count(*), map {
        'id not null': count(*) - count(id),
        'id unique': count(id) - count(distinct id),
        'order_id not null': count(*) - count(order_id)
    }
    from order_returns
    union all
    select 'cart_items', count(*), map {
        'id not null': count(*) - count(id),
        'id unique': count(id) - count(distinct id),
        'cart_id not null': count(*) - count(cart_id),
        'product_id not null': count(*) - count(product_id)
    }
    from cart_items
)
select table_name, unnest(map_keys(violations)) as rule, total_rows, unnest(map_values(violations)) as violating_rows
from checks
