with values_by_age as (
    select 'customers' as table_name, is_new, field_name, value
    from (
        select false as is_new, * from prior_customers
        union all select true, * from raw_customers anti join prior_customers using (id)
    ) unpivot include nulls (value for field_name in (age, registration_date, annual_income, total_orders))
    union all
    select 'products', false, 'price', price from prior_products
    union all
    select 'products', true, 'price', price from raw_products anti join prior_products using (id)
    union all
    select 'transactions', is_new, field_name, value
    from (
        select false as is_new, * from prior_transactions
        union all select true, * from raw_transactions anti join prior_transactions using (id)
    ) unpivot include nulls (value for field_name in (quantity, unit_price, transaction_date))
), layouts as (
    select table_name, field_name, min(value) as example,
        count(*) filter (not is_new) as earlier, count(*) filter (is_new) as arrived
    from values_by_age
    group by table_name, field_name, regexp_replace(regexp_replace(value, '[A-Za-z]+', 'A', 'g'), '[0-9]', '9', 'g')
), sized as (
    select *, sum(earlier) over field as earlier_rows, sum(arrived) over field as new_rows
    from layouts
    window field as (partition by table_name, field_name)
)
select table_name, field_name, earlier_rows::bigint as earlier_rows, new_rows::bigint as new_rows,
    sum(abs(arrived / nullif(new_rows, 0) - earlier / nullif(earlier_rows, 0))) / 2 as drift,
    sum(if(earlier = 0, arrived, 0))::bigint as unseen_layout_rows,
    min(example) filter (earlier = 0) as unseen_example
from sized
group by table_name, field_name, earlier_rows, new_rows
