-- uses: findings
select * from findings
where table_name = 'suppliers' and field_name = 'city'
