with sold as (
    select product_id, sum(unit_price * quantity)::decimal(18, 2) as total_revenue from order_items group by all
), links as (
    select id as product_id, name as product_name, unnest(list_distinct(category_ids)) as category_id
    from products
)
select category_id, product_id, name as category_name, product_name, total_revenue,
       rank() over (partition by category_id order by total_revenue desc nulls last) as revenue_rank
from sold join links using (product_id) join categories on id = category_id
