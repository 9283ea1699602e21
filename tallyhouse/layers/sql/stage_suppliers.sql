select * replace (trim(supplier_id, ' ') as supplier_id, trim(supplier_name, ' ') as supplier_name),
    timestamp '2024-01-01' as load_timestamp,
    'SOURCE_SYSTEM' as data_source
from raw_suppliers
where length(supplier_id) > 0
