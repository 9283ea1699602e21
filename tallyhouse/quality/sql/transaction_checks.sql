-- uses: stage_transactions, repaired_transactions
-- Every pair of a staged and a cleansed transaction row, for the cleansed rows of both extracts.
select o.is_current, 'transactions' as table_name, s.transaction_id as record_id, unnest([
    {field: 'quantity', original: s.quantity, cleaned: o.quantity::varchar, verdict: case
        when s.quantity = o.quantity::varchar then null
        when own.read_quantity is not null then 'Standardized/LOW'
        else if(s.quantity > '', 'InvalidNumber/HIGH', 'MissingValue/HIGH') end},
    {field: 'unit_price', original: s.unit_price, cleaned: o.unit_price::varchar, verdict: case
        when s.unit_price = o.unit_price::varchar then null
        when own.read_price is not null then 'Standardized/LOW'
        else if(s.unit_price > '', 'InvalidNumber/HIGH', 'MissingValue/HIGH') end},
    {field: 'transaction_date', original: s.transaction_date, cleaned: o.transaction_date,
        verdict: if(lower(s.transaction_date) = lower(o.transaction_date), null, 'DefaultedValue/MEDIUM')}
]) as checked
from stage_transactions s
join repaired_transactions own on own.is_current and own.id = s.id
join repaired_transactions o on o.identified and lower(s.transaction_id) = lower(o.transaction_id)
