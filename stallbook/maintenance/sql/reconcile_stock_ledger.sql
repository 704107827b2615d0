with stock as (
    select *, warehouse_id = min(warehouse_id) over (partition by product_id) as is_first from inventory
), lines as (
    select *, id = min(id) over (partition by order_id, product_id) as is_lowest from order_items
), cancellations as (
    select distinct seq, order_id from request_log
    where action = 'status_change' and new_status = 'cancelled' and old_status != 'cancelled'
), events as (
    select product_id, warehouse_id, -quantity as moved, -quantity as noted
    from lines join stock using (product_id) where is_first
    union all
    select product_id, warehouse_id, quantity, if(is_first, quantity, 0)
    from lines join stock using (product_id) join order_returns on order_item_id = lines.id
    union all
    select product_id, warehouse_id, if(is_lowest, quantity, 0), quantity
    from lines join stock using (product_id) join cancellations using (order_id)
)
select product_id, warehouse_id, coalesce(sum(moved), 0)::bigint as balance_change,
       coalesce(sum(noted), 0)::bigint as ledger_change, balance_change - ledger_change as drift,
       any_value(quantity_available) + balance_change as closing_quantity
from inventory left join events using (product_id, warehouse_id)
group by product_id, warehouse_id
