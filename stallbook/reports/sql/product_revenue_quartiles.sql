select product_id, name, sum(unit_price * quantity)::decimal(18, 2) as total_revenue,
       (ntile(4) over (order by total_revenue desc nulls last, product_id))::int as revenue_quartile,
       ['Top 25 percent', 'Upper Mid 25 percent', 'Lower Mid 25 percent', 'Bottom 25 percent'][revenue_quartile]
           as quartile_label
from order_items join products on products.id = product_id
group by product_id, name
