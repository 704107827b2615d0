with totals as (
    select product_id, sum(stars * 100)::bigint as total, count(stars) as n, count(*) as total_ratings
    from feedback where kind = 'rating' group by all
)
select product_id, ((2 * total + sign(total) * n) // (2 * n) * 0.01)::decimal(12, 2) as avg_rating, total_ratings
from totals
