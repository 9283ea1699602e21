-- uses: repaired_customers
select id, city, state from repaired_customers where is_current
