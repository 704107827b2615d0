-- Means are held in units of 1e-18 cents; a slack of 100 units puts sums of thirds back on a half cent.
with means as (
    select customer_id, email, 1000000000000000000::hugeint as cent,
           (sum(total_amount) * 100)::hugeint * cent // count(total_amount) as own
    from shop_orders join users on users.id = customer_id and status = 'delivered'
    group by customer_id, email
), compared as (
    select *, sum(own) over () // count(own) over () as platform, own - platform as gap, cent // 2 + 100 as half
    from means
)
select customer_id, email,
       (((own + sign(own) * half) // cent)::bigint * 0.01)::decimal(18, 2) as customer_avg_order_value,
       (((platform + sign(platform) * half) // cent)::bigint * 0.01)::decimal(18, 2) as platform_avg_order_value,
       (((gap + sign(gap) * half) // cent)::bigint * 0.01)::decimal(18, 2) as difference
from compared
