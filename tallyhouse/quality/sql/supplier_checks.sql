-- uses: stage_suppliers, repaired_suppliers
-- Every pair of a staged and a cleansed supplier row, for the cleansed rows of both extracts.
select is_current, 'suppliers' as table_name, s.supplier_id as record_id, unnest([
    {field: 'email', original: s.email, cleaned: o.email, verdict: case
        when s.email is null then null
        when lower(trim(s.email, ' ')) != o.email then 'InvalidEmail/MEDIUM'
        when not regexp_full_match(o.email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')
            then 'InvalidEmail/MEDIUM' end},
    {field: 'city', original: s.city, cleaned: o.city,
        verdict: if(upper(trim(ifnull(s.city, 'UNKNOWN'), ' ')) = o.city, null, 'StandardizedCase/LOW')}
]) as checked
from stage_suppliers s join repaired_suppliers o on o.identified and lower(s.supplier_id) = lower(o.supplier_id)
