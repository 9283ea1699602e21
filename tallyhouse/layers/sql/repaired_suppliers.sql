-- Every supplier row of both extracts with its repaired values and score. "sent" is the raw row.
select is_current, id, sent,
    if(trim(sent.supplier_id, ' ') > '', trim(sent.supplier_id, ' '), 'UNKNOWN') as supplier_id,
    if(trim(sent.supplier_name, ' ') > '', trim(sent.supplier_name, ' '), 'UNKNOWN') as supplier_name,
    if(trim(sent.email, ' ') > '', lower(trim(sent.email, ' ')), 'unknown@company.com') as email,
    if(trim(sent.city, ' ') > '', upper(trim(sent.city, ' ')), 'UNKNOWN') as city,
    if(identified, 2, 0) + if(trim(sent.supplier_name, ' ') > '', 2, 0) + if(contains(sent.email, '@'), 2, 0) as score,
    identified
from (
    select is_current, id, extracts as sent, ifnull(trim(supplier_id, ' ') > '', false) as identified
    from (select true as is_current, * from raw_suppliers union all select false, * from prior_suppliers) extracts
)
