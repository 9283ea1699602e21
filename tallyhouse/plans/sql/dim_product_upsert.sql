-- uses: repaired_products
with listed as (
    select is_current, id,
        {product_id: product_id, product_name: product_name, category: category, brand: brand} as attributes
    from repaired_products
    where identified
)
select row_number() over (order by was.id is null, id) as product_key, id,
    unnest(ifnull(now.attributes, was.attributes)),
    case
        when was.id is null then 'INSERTED'
        when now.id is null then 'RETIRED'
        else if(was.attributes = now.attributes, 'UNCHANGED', 'UPDATED')
    end as change_type
from (from listed where not is_current) was full join (from listed where is_current) now using (id)
