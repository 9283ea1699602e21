-- uses: findings
select * from findings
where table_name = 'transactions' and field_name in ('customer_id', 'product_id')
