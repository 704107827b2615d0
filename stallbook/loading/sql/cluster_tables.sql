with lines as (select order_id, count(*) as line_count, sum(quantity) as units from order_items group by all),
     paid as (select order_id, count(*) as payment_count from payments group by all)
select order_id, created_at is not null as has_order, total_amount, coalesce(line_count, 0) as line_count,
       coalesce(units, 0)::bigint as units, coalesce(payment_count, 0) as payment_count
from (select id as order_id, * from shop_orders) full join lines using (order_id) full join paid using (order_id)
