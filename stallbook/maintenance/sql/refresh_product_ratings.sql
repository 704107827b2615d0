with touched as (
    select product_id as id, sum(stars * 100)::bigint as total, count(stars) as n
    from feedback where kind = 'rating'
    group by all having max(created_at) >= timestamp '2026-03-01'
)
select id as product_id, n is not null as refreshed,
       if(refreshed, (2 * total + sign(total) * n) // (2 * n) * 0.01, 0)::decimal(12, 2) as avg_rating
from products left join touched using (id)
