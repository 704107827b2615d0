select distinct on (cart_id, product_id) cart_id, product_id, id as cart_item_id, quantity, added_at
from cart_items
order by added_at desc nulls last, id desc
