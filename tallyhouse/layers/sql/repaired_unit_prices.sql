-- uses: repaired_transactions
select id, sent.unit_price as raw_unit_price, unit_price from repaired_transactions where is_current
