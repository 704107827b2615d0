with units as (
    select product_id, strftime(created_at, '%Y-%m') as month, sum(quantity) as units
    from order_items join shop_orders on shop_orders.id = order_id
    where created_at >= timestamp '2026-01-15 12:00:00'
    group by all
), places as (
    select *, rank() over (partition by month order by units desc nulls last) as place from units
)
select product_id, later.month as current_month, earlier.month as previous_month, name,
       later.place as current_rank, earlier.place as previous_rank,
       earlier.place - later.place as rank_improvement
from places as earlier join places as later using (product_id) join products on id = product_id
where earlier.month < later.month and rank_improvement > 0
