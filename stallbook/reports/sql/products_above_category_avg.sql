with links as (
    select id, name, base_price, (base_price * 100)::bigint as cents,
           unnest(list_distinct(category_ids)) as category_id
    from products
), compared as (
    select *, (sum(cents) over peers)::bigint as total, count(cents) over peers as n
    from links window peers as (partition by category_id)
)
select compared.id, category_id, compared.name, base_price, categories.name as category_name,
       ((2 * total + sign(total) * n) // (2 * n) * 0.01)::decimal(10, 2) as category_avg_price
from compared join categories on categories.id = category_id
where cents * n > total
