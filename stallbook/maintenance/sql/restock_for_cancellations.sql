with cancellations as (
    select distinct seq, order_id from request_log
    where action = 'status_change' and new_status = 'cancelled' and old_status != 'cancelled'
), lines as (
    select id, product_id, if(id = min(id) over (partition by seq, product_id), quantity, 0) as units
    from cancellations join order_items using (order_id)
)
select product_id, warehouse_id, coalesce(sum(units), 0)::bigint as units_restored,
       count(id) as movements_logged, any_value(quantity_available) + units_restored as quantity_available
from inventory left join lines using (product_id)
group by product_id, warehouse_id
