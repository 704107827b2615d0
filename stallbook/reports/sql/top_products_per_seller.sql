with sold as (select seller_id, product_id, sum(quantity) as units from order_items group by all)
select distinct on (sold.seller_id) sold.seller_id, product_id, name as top_product
from sold join products on id = product_id
order by units desc nulls last, product_id
