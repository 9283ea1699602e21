-- uses: raw_fields, raw_cells, repaired_customers, repaired_products, repaired_transactions, repaired_suppliers
with cleansed as (
    select 'customers' as table_name, id, field_name, cleaned,
        case field_name
            when 'age' then age_kept
            when 'gender' then upper(trim(sent.gender, ' ')) in ('M', 'MALE', 'F', 'FEMALE', 'OTHER')
            else true end as accepted
    from (from repaired_customers where is_current and identified) unpivot (cleaned for field_name in (
        customer_id, first_name, last_name, age, gender, city, state, registration_date, annual_income, total_orders))
    union all
    select 'products', id, field_name, cleaned, field_name != 'price' or price_kept
    from (select * replace (price::varchar as price) from repaired_products where is_current and identified)
        unpivot (cleaned for field_name in (product_id, product_name, category, brand, price))
    union all
    select 'transactions', id, field_name, cleaned,
        case field_name when 'quantity' then quantity_kept when 'unit_price' then price_kept else true end
    from (
        select * replace (quantity::varchar as quantity, unit_price::varchar as unit_price)
        from repaired_transactions where is_current and identified
    ) unpivot (cleaned for field_name in (
        transaction_id, customer_id, product_id, quantity, unit_price, transaction_date))
    union all
    select 'suppliers', id, field_name, cleaned, true
    from (from repaired_suppliers where is_current and identified)
        unpivot (cleaned for field_name in (supplier_id, supplier_name, email, city))
), outcomes as (
    select table_name, field_name, case
        when ifnull(trim(value, ' '), '') = '' then 'filled'
        when not accepted then 'replaced'
        when cleaned != value then 'reformatted'
        else 'unchanged' end as outcome
    from cleansed join raw_cells using (table_name, id, field_name)
)
select table_name, field_name,
    count(*) filter (outcome = 'filled') as filled_count,
    count(*) filter (outcome = 'replaced') as replaced_count,
    count(*) filter (outcome = 'reformatted') as reformatted_count,
    count(*) filter (outcome = 'unchanged') as unchanged_count
from raw_fields left join outcomes using (table_name, field_name)
group by all
