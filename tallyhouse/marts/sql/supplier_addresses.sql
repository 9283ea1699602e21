-- uses: ods_suppliers
-- The cleansed supplier rows, each with its email as "address" if that can be written to.
select *, lower(supplier_id) as supplier,
    if(regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}'),
        nullif(email, 'unknown@company.com'), null) as address
from ods_suppliers
