with links as (
    select *, unnest(list_distinct(category_ids)) as category_id from products where brand_name is not null
)
select links.id as product_id, category_id, links.name as product_name, base_price,
       business_name as seller_name, brand_name, categories.name as category_name
from links
join categories on categories.id = category_id
join users on users.id = seller_id and business_name is not null
