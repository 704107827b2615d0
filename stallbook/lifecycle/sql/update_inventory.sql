with recursive requests as (
    select distinct seq, requested_at, product_id, warehouse_id, coalesce(quantity >= 1, false) as is_valid,
           if(movement in ('stock_out', 'damaged'), -quantity, quantity)::bigint as delta
    from request_log where action = 'update_inventory'
), queue as materialized (
    select *, row_number() over (partition by product_id, warehouse_id order by seq) as turn
    from requests join inventory using (product_id, warehouse_id)
), balances (product_id, warehouse_id, turn, balance) as (
    select product_id, warehouse_id, turn, quantity_available::bigint from queue where turn = 1
    union all
    select product_id, warehouse_id, turn + 1, balance + if(is_valid and (delta > 0 or balance >= -delta), delta, 0)
    from balances join queue using (product_id, warehouse_id, turn)
), walked as (
    select *, balance is not null and is_valid and (delta > 0 or balance >= -delta) as is_applied,
           balance + if(is_applied, delta, 0) as balance_after
    from queue join balances using (product_id, warehouse_id, turn)
)
select seq, requests.product_id, requests.warehouse_id, coalesce(is_applied, false) as accepted,
       case
           when not requests.is_valid then 'Invalid request'
           when balance is null then 'Not found'
           when not is_applied then 'Cannot reduce stock below zero'
       end as reason,
       balance_after
from requests left join walked using (seq)
