select distinct business_name as seller_name, email as seller_email, name as product_with_1star, 1 as stars
from products join users on users.id = seller_id and business_name is not null
where products.id in (select product_id from feedback where kind = 'rating' and stars = 1)
