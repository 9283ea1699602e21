-- uses: repaired_transactions
-- The cleansed transactions with their date read and their amount.
select *,
    lower(customer_id) as customer,
    lower(product_id) as product,
    regexp_extract(transaction_date, '^[^ T]*') as head,
    case
        when starts_with(head, '0000') then null
        when regexp_full_match(head, '\d{4}-\d\d?-\d\d?|\d{4}/\d\d?/\d\d?') then try_cast(head as date)
        when regexp_full_match(head, '\d{8}') then try_cast(concat_ws('-', head[:4], head[5:6], head[7:]) as date)
    end as sale_date,
    try_cast(quantity * unit_price::decimal(24, 2) as decimal(14, 2)) as amount
from repaired_transactions
where is_current and identified
