with best as (
    select seller_id, product_id, sum(quantity)::bigint as total_qty_sold
    from order_items group by seller_id, product_id
    qualify total_qty_sold is not distinct from max(total_qty_sold) over (partition by seller_id)
)
select best.seller_id, product_id, business_name as seller_name, name as best_selling_product, total_qty_sold
from best
join users on users.id = best.seller_id and business_name is not null
join products on products.id = product_id
