with recursive paths (id, name, depth, full_path) as (
    select id, name, 0, left(name, 500) from categories where parent_id is null
    union all
    select child.id, child.name, depth + 1, left(full_path || ' → ' || child.name, 500)
    from paths join categories as child on child.parent_id = paths.id
)
select * from paths
