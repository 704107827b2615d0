with ordered as (
    select customer_id, count(*) as orders, min(created_at) as first_order_date,
           max(created_at) as latest_order_date, count(*) filter (status = 'delivered') as completed,
           sum(total_amount) filter (status = 'delivered') as spent
    from shop_orders group by all
), returned as (
    select customer_id, count(*) as returned,
           sum(list_sum([refund.amount for refund in refunds])) as refunded
    from order_returns group by all
), rated as (
    select customer_id, count(*) as ratings from feedback where kind = 'rating' group by all
)
select customer_id, email, coalesce(orders, 0) as total_orders, first_order_date, latest_order_date,
       coalesce(completed, 0) as completed_orders, coalesce(spent, 0)::decimal(18, 2) as lifetime_spend,
       coalesce(returned.returned, 0) as total_returns, coalesce(refunded, 0)::decimal(18, 2) as refunded_amount,
       coalesce(ratings, 0) as total_ratings
from (select id as customer_id, email from users where role = 'customer')
left join ordered using (customer_id)
left join returned using (customer_id)
left join rated using (customer_id)
