select id, customer_id,
    if(income > 0, income, 30000.00) as annual_income,
    ifnull(orders, 1) as total_orders,
    ifnull(registered, date '2023-01-01') as registration_date,
    income is null or income = 0 as income_defaulted,
    orders is null as orders_defaulted,
    registered is null as date_defaulted
from (
    select id, trim(customer_id, ' ') as customer_id,
        if(regexp_full_match(annual_income, '[0-9]+([.][0-9]*)?'), try_cast(annual_income as decimal(10, 2)), null)
            as income,
        if(regexp_full_match(total_orders, '[0-9]+'), try_cast(total_orders as integer), null) as orders,
        regexp_extract(trim(registration_date, ' '), '^[^ T]*') as head,
        case
            when starts_with(head, '0000') then null
            when regexp_full_match(head, '\d{4}-\d\d?-\d\d?|\d{4}/\d\d?/\d\d?') then try_cast(head as date)
            when regexp_full_match(head, '\d{8}') then try_cast(concat_ws('-', head[:4], head[5:6], head[7:]) as date)
        end as registered
    from raw_customers
)
where customer_id > ''
