with served as (
    select distinct seller_id, customer_id from order_items join shop_orders on shop_orders.id = order_id
), leaders as (
    select seller_id, count(*) as unique_customers, rank() over (order by count(*) desc) as customer_rank
    from served group by seller_id qualify customer_rank <= 10
)
select seller_id, customer_rank, business_name, unique_customers
from leaders join users on id = seller_id and business_name is not null
