-- Ratings meet a seller's line counts per product, not the lines, and only in a query that reads them.
with lines as (
    select order_id, seller_id, product_id, cast(unit_price * 100 as bigint) * quantity as cents
    from {order_items} as items
), sold as (
    select * from lines left semi join {orders} as orders on orders.id = order_id
), sales as (
    select seller_id, count(distinct order_id) as total_orders, sum(cents) as cents from sold group by all
), rated as (
    select seller_id, cast(sum(avg_rating * line_count) as decimal(20, 2)) as rating_total,
           sum(line_count) as rated_lines
    from (select seller_id, product_id, count(*) as line_count from sold group by all)
    join {product_avg_ratings} as ratings using (product_id)
    where avg_rating is not null
    group by all
)
select seller_id, business_name as seller_name, total_orders, cast(cents * 0.01 as decimal(18, 2)) as total_revenue,
       cast(round(try_divide(rating_total, rated_lines), 2) as decimal(12, 2)) as avg_rating,
       top_product as top_product_by_units
from sales
left join rated using (seller_id)
left join {top_products_per_seller} as best using (seller_id)
join {users} as users on users.id = seller_id and business_name is not null
