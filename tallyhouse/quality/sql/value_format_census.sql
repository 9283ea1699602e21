-- uses: raw_cells
select table_name, field_name,
    regexp_replace(regexp_replace(value, '[A-Za-z]+', 'A', 'g'), '[0-9]', '9', 'g') as shape,
    count(*) as row_count,
    min(value) as example
from raw_cells
where field_name in (
    'age', 'registration_date', 'annual_income', 'total_orders', 'price', 'quantity', 'unit_price', 'transaction_date')
group by all
