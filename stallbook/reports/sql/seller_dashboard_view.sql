with stars as (
    select product_id, sum(stars * 100)::bigint as total, count(stars) as n
    from feedback where kind = 'rating' group by all
), ratings as (
    select product_id, (2 * total + sign(total) * n) // (2 * n) as hundredths from stars
), sold as (
    select seller_id, product_id, sum(quantity) as units from order_items group by all
), best as (
    select distinct on (sold.seller_id) sold.seller_id, name as top_product_by_units
    from sold join products on id = product_id
    order by units desc nulls last, product_id
), sales as (
    select seller_id, count(distinct order_id) as total_orders,
           sum(unit_price * quantity)::decimal(18, 2) as total_revenue,
           sum(hundredths)::bigint as total, count(hundredths) as n
    from order_items left join ratings using (product_id)
    where order_id in (select id from shop_orders)
    group by all
)
select seller_id, business_name as seller_name, total_orders, total_revenue,
       ((2 * total + sign(total) * n) // (2 * n) * 0.01)::decimal(12, 2) as avg_rating, top_product_by_units
from sales left join best using (seller_id) join users on id = seller_id and business_name is not null
