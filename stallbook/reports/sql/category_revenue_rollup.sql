with recursive tree (id, name, lineage) as (
    select id, name, [id] from categories where parent_id is null
    union all
    select child.id, child.name, lineage || [child.id]
    from tree join categories as child on child.parent_id = tree.id
), links as (
    select id as product_id, unnest(category_ids) as category_id from products
), members as (
    select distinct product_id, unnest(lineage) as id from links join tree on id = category_id
), sold as (
    select product_id, sum(unit_price * quantity) as revenue from order_items group by all
)
select id as category_id, name as category_name, (len(lineage) - 1)::int as depth,
       count(product_id) as product_count, coalesce(sum(revenue), 0)::decimal(18, 2) as total_revenue
from tree left join members using (id) left join sold using (product_id)
group by all
