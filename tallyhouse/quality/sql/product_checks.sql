-- uses: stage_products, repaired_products
-- Every pair of a staged and a cleansed product row, for the cleansed rows of both extracts.
select is_current, 'products' as table_name, s.product_id as record_id, unnest([
    {field: 'price', original: s.price, cleaned: o.price::varchar,
        verdict: if(s.price = o.price::varchar, null, if(s.price > '', 'InvalidNumber/HIGH', 'DefaultedValue/HIGH'))},
    {field: 'category', original: s.category, cleaned: o.category,
        verdict: if(upper(trim(ifnull(s.category, 'GENERAL'), ' ')) = o.category, null, 'StandardizedCase/LOW')},
    {field: 'brand', original: s.brand, cleaned: o.brand,
        verdict: if(upper(trim(ifnull(s.brand, 'GENERIC'), ' ')) = o.brand, null, 'StandardizedCase/LOW')}
]) as checked
from stage_products s join repaired_products o on o.identified and lower(s.product_id) = lower(o.product_id)
