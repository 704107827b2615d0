with keyed as (
    select 'product' as dimension, product_id as key_id, seller_id as counterpart, * from order_items
    union all
    select 'seller', seller_id, product_id, * from order_items where seller_id is not null
)
select dimension, key_id, count(*) as line_count, count(distinct order_id) as order_count,
       sum(quantity)::bigint as units, sum(unit_price::decimal(28, 2) * quantity)::decimal(38, 2) as revenue,
       count(distinct counterpart) as counterparts
from keyed group by all
