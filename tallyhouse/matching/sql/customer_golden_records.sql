-- uses: repaired_customers, customer_identity_groups
with ranked as (
    select *, row_number() over (order by sent.created_timestamp nulls first, id) as recency
    from repaired_customers
    where is_current and identified
)
select group_id, group_size, count(*) as source_rows,
    arg_max(first_name, recency) filter (trim(sent.first_name, ' ') > '') as first_name,
    arg_max(last_name, recency) filter (trim(sent.last_name, ' ') > '') as last_name,
    arg_max(age::integer, recency) filter (age_kept) as age,
    arg_max(gender, recency) filter (upper(trim(sent.gender, ' ')) in ('M', 'MALE', 'F', 'FEMALE', 'OTHER')) as gender,
    arg_max(city, recency) filter (trim(sent.city, ' ') > '') as city,
    arg_max(state, recency) filter (trim(sent.state, ' ') > '') as state
from ranked
join customer_identity_groups persons on persons.customer_id = lower(ranked.customer_id)
group by group_id, group_size
