with links as (select id as product_id, unnest(list_distinct(category_ids)) as category_id from products)
select category_id, seller_id, name as category_name, business_name,
       sum(unit_price * quantity)::decimal(18, 2) as category_revenue,
       (dense_rank() over (partition by category_id order by category_revenue desc nulls last))::int
           as seller_rank
from order_items
join links using (product_id)
join categories on categories.id = category_id
join users on users.id = seller_id and business_name is not null
group by category_id, seller_id, name, business_name
qualify seller_rank <= 3
