select product_id, warehouse_id, name as product_name, inventory.* exclude (product_id, warehouse_id),
       reorder_threshold::bigint - quantity_available as units_below_threshold
from inventory join products on id = product_id
where units_below_threshold > 0
