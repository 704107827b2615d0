with returned as (
    select product_id, sum(quantity) as units, count(*) as lines
    from order_returns join order_items on order_items.id = order_item_id group by all
)
select product_id, warehouse_id, coalesce(units, 0)::bigint as units_restored,
       if(warehouse_id = min(warehouse_id) over (partition by product_id), coalesce(lines, 0), 0)
           as movements_logged,
       quantity_available + units_restored as quantity_available
from inventory left join returned using (product_id)
