select id as seller_id, business_name, email as seller_email,
       (select count(*) from products where products.seller_id = users.id) as total_products
from users
where role = 'seller' and business_name is not null
