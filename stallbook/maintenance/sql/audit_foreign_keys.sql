with links (link, target, referred) as (
    values
        ('shop_orders.customer_id', 'users', (select list(customer_id) from shop_orders)),
        ('order_items.seller_id', 'users', (select list(seller_id) from order_items)),
        ('feedback.customer_id', 'users', (select list(customer_id) from feedback)),
        ('order_returns.customer_id', 'users', (select list(customer_id) from order_returns)),
        ('order_items.order_id', 'orders', (select list(order_id) from order_items)),
        ('payments.order_id', 'orders', (select list(order_id) from payments)),
        ('order_returns.order_id', 'orders', (select list(order_id) from order_returns)),
        ('order_items.product_id', 'products', (select list(product_id) from order_items)),
        ('inventory.product_id', 'products', (select list(product_id) from inventory)),
        ('feedback.product_id', 'products', (select list(product_id) from feedback)),
        ('shop_orders.coupon_id', 'coupons', (select list(coupon_id) from shop_orders))
), known as (
    select 'users' as target, id from users
    union all select 'orders', id from shop_orders
    union all select 'products', id from products
    union all select 'coupons', id from coupons
), broken as (
    select link, count(*) - count(id) as nulls, count(id) as dangling, count(distinct id) as kinds
    from (select link, target, unnest(referred) as id from links) anti join known using (target, id)
    group by all
)
select link, coalesce(len(referred), 0) as total_rows, coalesce(broken.nulls, 0) as null_rows,
       coalesce(dangling, 0) as dangling_rows, coalesce(kinds, 0) as dangling_values
from links left join broken using (link)
