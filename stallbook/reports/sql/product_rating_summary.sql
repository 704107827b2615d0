with totals as (
    select products.id, name, base_price,
           count(*) filter (kind = 'review') as total_reviews,
           count(*) filter (kind = 'rating') as total_ratings,
           (sum(stars * 100) filter (kind = 'rating'))::bigint as total,
           count(stars) filter (kind = 'rating') as n
    from products left join feedback on product_id = products.id
    group by all
)
select * exclude (total, n), ((2 * total + sign(total) * n) // (2 * n) * 0.01)::decimal(12, 2) as avg_rating
from totals
