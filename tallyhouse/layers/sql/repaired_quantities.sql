-- uses: repaired_transactions
select id, sent.quantity as raw_quantity, quantity from repaired_transactions where is_current
