with lines as (
    select order_items.id as order_item_id, order_id, name as product_name, quantity,
           (unit_price * 100)::bigint * quantity as part,
           (sum(part) over (partition by order_id))::bigint as whole
    from order_items join products on products.id = product_id
)
select * exclude (part, whole),
       (part * 0.01)::decimal(18, 2) as line_total,
       (whole * 0.01)::decimal(18, 2) as order_total,
       ((20000 * part + sign(part) * abs(whole)) // nullif(2 * whole, 0) * 0.01)::decimal(18, 2) as pct_of_order
from lines
