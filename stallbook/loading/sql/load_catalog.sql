select id as product_id, sku, replace(replace(lower(name), ' ', '-'), '''', '') as slug,
       0::decimal(12, 2) as avg_rating, count(warehouse_id) as opening_movements,
       coalesce(sum(quantity_available), 0)::bigint as opening_units
from products left join inventory on inventory.product_id = id
group by id, sku, name
