select seller_id,
       (row_number() over (partition by seller_id order by base_price desc nulls last, products.id))::int
           as price_rank,
       business_name as seller_name, products.id as product_id, name as product_name, base_price
from products join users on users.id = seller_id and business_name is not null
qualify price_rank <= 3
