-- uses: findings
select * from findings
where table_name = 'customers' and field_name = 'age'
