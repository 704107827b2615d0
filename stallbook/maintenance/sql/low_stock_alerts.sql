with counts as (select distinct * from request_log where action = 'stock_count')
select seq, product_id, warehouse_id, quantity as current_qty, threshold, requested_at as alerted_at
from counts join inventory using (product_id, warehouse_id)
window history as (partition by product_id, warehouse_id order by seq)
qualify quantity < threshold and if(
    row_number() over history = 1,
    quantity_available >= reorder_threshold,
    lag(quantity >= threshold) over history
)
