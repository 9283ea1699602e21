-- uses: ods_transactions
select row_number() over (order by id) as row_key, * from ods_transactions
