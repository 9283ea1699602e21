-- uses: findings
select * from findings
where table_name = 'products' and field_name = 'brand'
