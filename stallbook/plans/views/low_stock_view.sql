select product_id, warehouse_id, products.name as product_name, warehouse_name, warehouse_location,
       cast(quantity_available as int) as quantity_available, reorder_threshold,
       cast(reorder_threshold as bigint) - quantity_available as units_below_threshold
from {inventory} as inventory join {products} as products on products.id = product_id
where quantity_available < reorder_threshold
