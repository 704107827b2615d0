with stock as (select *, warehouse_id = min(warehouse_id) over (partition by product_id) as is_first from inventory)
select stock.product_id, warehouse_id, coalesce(sum(quantity), 0)::bigint as units_deducted,
       count(id) as movements_logged, any_value(quantity_available) - units_deducted as quantity_available
from stock left join order_items on order_items.product_id = stock.product_id and is_first
group by stock.product_id, warehouse_id
