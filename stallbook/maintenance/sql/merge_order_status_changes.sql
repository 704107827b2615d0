with newest as (
    select distinct on (order_id) order_id as id, seq as last_seq, new_status
    from request_log where action = 'status_change' and new_status is not null
    order by seq desc
)
select id, customer_id, coalesce(new_status, status) as status, total_amount, created_at, delivered_at, last_seq
from shop_orders left join newest using (id)
