-- uses: stage_customers, repaired_customers
-- Every pair of a staged and a cleansed customer row, for the cleansed rows of both extracts.
select is_current, 'customers' as table_name, s.customer_id as record_id, unnest([
    {field: 'age', original: s.age, cleaned: o.age, verdict: case
        when ifnull(s.age, '') = '' then 'MissingValue/HIGH'
        when regexp_matches(s.age, '[^0-9]') then 'InvalidFormat/HIGH'
        when ltrim(s.age, '0') = '' then 'OutOfRangeLow/HIGH'
        when try_cast(s.age as double) > 100 then 'OutOfRangeHigh/HIGH'
        when s.age != o.age then 'Standardized/LOW' end},
    {field: 'gender', original: s.gender, cleaned: o.gender,
        verdict: if(upper(trim(s.gender, ' ')) = o.gender, null, 'StandardizedValue/LOW')},
    {field: 'city', original: s.city, cleaned: o.city,
        verdict: if(upper(trim(ifnull(s.city, 'UNKNOWN'), ' ')) = o.city, null,
            if(s.city > '', 'StandardizedCase/LOW', 'DefaultedValue/MEDIUM'))},
    {field: 'state', original: s.state, cleaned: o.state,
        verdict: if(upper(trim(ifnull(s.state, 'UNKNOWN'), ' ')) = o.state, null,
            if(s.state > '', 'StandardizedCase/LOW', 'DefaultedValue/MEDIUM'))},
    {field: 'registration_date', original: s.registration_date, cleaned: o.registration_date,
        verdict: if(lower(s.registration_date) = lower(o.registration_date), null, 'DefaultedValue/MEDIUM')}
]) as checked
from stage_customers s join repaired_customers o on o.identified and lower(s.customer_id) = lower(o.customer_id)
