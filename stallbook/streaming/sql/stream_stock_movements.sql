with firsts as (
    select product_id, min(warehouse_id) as warehouse_id from inventory group by all
), cancellations as (
    select distinct seq, order_id from request_log
    where action = 'status_change' and new_status = 'cancelled' and old_status != 'cancelled'
)
select 'stock_out' as movement_type, id as source_id, id as order_item_id, warehouse_id, product_id, quantity,
       'Auto deducted for order item id ' || id as note
from order_items join firsts using (product_id)
union all
select 'returned', order_returns.id, order_item_id, warehouse_id, product_id, quantity,
       'Auto restored for return id ' || order_returns.id
from order_items join firsts using (product_id) join order_returns on order_item_id = order_items.id
union all
select 'stock_in', seq, id, warehouse_id, product_id, quantity, 'Restored due to cancelled order id ' || order_id
from order_items join inventory using (product_id) join cancellations using (order_id)
