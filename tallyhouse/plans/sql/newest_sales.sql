-- uses: dated_sales
-- The row that counts for each transaction ID.
select *, count(*) over (partition by lower(transaction_id)) as source_rows
from dated_sales
qualify row_number() over (
    partition by lower(transaction_id) order by sent.created_timestamp desc nulls last, id desc) = 1
