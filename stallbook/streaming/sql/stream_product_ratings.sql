with totals as (
    select product_id, count(*) as total_ratings, sum(stars * 100)::bigint as total, count(stars) as n
    from feedback where kind = 'rating' and product_id in (select id from products) group by all
)
select product_id, total_ratings, ((2 * total + sign(total) * n) // (2 * n) * 0.01)::decimal(12, 2) as avg_rating
from totals
