-- Every customer row of both extracts with its repaired values and score. "sent" is the raw row.
select is_current, id, sent,
    if(trim(sent.customer_id, ' ') > '', trim(sent.customer_id, ' '), 'UNKNOWN') as customer_id,
    if(trim(sent.first_name, ' ') > '', trim(sent.first_name, ' '), 'UNKNOWN') as first_name,
    if(trim(sent.last_name, ' ') > '', trim(sent.last_name, ' '), 'UNKNOWN') as last_name,
    if(age_kept, sent.age, if(age_positive, '65', '25')) as age,
    ifnull(map {'M': 'MALE', 'MALE': 'MALE', 'F': 'FEMALE', 'FEMALE': 'FEMALE'}[upper(trim(sent.gender, ' '))], 'OTHER')
        as gender,
    if(trim(sent.city, ' ') > '', upper(trim(sent.city, ' ')), 'UNKNOWN') as city,
    if(trim(sent.state, ' ') > '', upper(trim(sent.state, ' ')), 'UNKNOWN') as state,
    if(trim(sent.registration_date, ' ') > '', trim(sent.registration_date, ' '), '2023-01-01') as registration_date,
    if(trim(sent.annual_income, ' ') > '', trim(sent.annual_income, ' '), '30000') as annual_income,
    if(trim(sent.total_orders, ' ') > '', trim(sent.total_orders, ' '), '1') as total_orders,
    if(identified, 2, 0) + if(trim(sent.first_name, ' ') > '', 2, 0) + if(trim(sent.last_name, ' ') > '', 2, 0)
        + if(sent.gender > '', 2, 0) + if(age_positive, 2, 0) as score,
    identified, age_kept
from (
    select is_current, id, extracts as sent,
        ifnull(trim(customer_id, ' ') > '', false) as identified,
        ifnull(regexp_full_match(age, '0*([1-9][0-9]?|100)'), false) as age_kept,
        regexp_full_match(age, '0*[1-9][0-9]*') as age_positive
    from (select true as is_current, * from raw_customers union all select false, * from prior_customers) extracts
)
