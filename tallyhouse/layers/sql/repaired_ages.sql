-- uses: repaired_customers
select id, sent.age as raw_age, age from repaired_customers where is_current
