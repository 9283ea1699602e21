-- uses: repaired_customers
select id, sent.gender as raw_gender, gender from repaired_customers where is_current
