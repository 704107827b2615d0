select product_id, max(base_price) as base_price, count(*) as line_count,
       count(*) filter (unit_price < base_price) as lines_below_list,
       sum(unit_price * quantity::decimal(20, 0))::decimal(38, 2) as revenue,
       coalesce(sum((base_price - unit_price) * quantity::decimal(20, 0)) filter (unit_price < base_price), 0)
           ::decimal(38, 2) as markdown
from order_items left join products on products.id = product_id
group by product_id
