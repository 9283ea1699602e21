-- Every transaction row of both extracts with its repaired values and score. "sent" is the raw row.
select is_current, id, sent,
    if(trim(sent.transaction_id, ' ') > '', trim(sent.transaction_id, ' '), 'UNKNOWN') as transaction_id,
    if(trim(sent.customer_id, ' ') > '', trim(sent.customer_id, ' '), 'UNKNOWN') as customer_id,
    if(trim(sent.product_id, ' ') > '', trim(sent.product_id, ' '), 'UNKNOWN') as product_id,
    if(read_quantity > 0, read_quantity, 1) as quantity,
    if(read_price > 0, read_price, 10.00) as unit_price,
    if(trim(sent.transaction_date, ' ') > '', trim(sent.transaction_date, ' '), '2023-01-01') as transaction_date,
    if(identified, 2, 0) + if(trim(sent.customer_id, ' ') > '', 2, 0) + if(trim(sent.product_id, ' ') > '', 2, 0)
        + if(read_quantity > 0, 2, 0) as score,
    identified, read_quantity, read_price,
    ifnull(read_quantity > 0, false) as quantity_kept,
    ifnull(read_price > 0, false) as price_kept
from (
    select is_current, id, extracts as sent,
        ifnull(trim(transaction_id, ' ') > '', false) as identified,
        if(regexp_full_match(quantity, '[0-9]+'), try_cast(quantity as integer), null) as read_quantity,
        if(regexp_full_match(unit_price, '[0-9]+([.][0-9]*)?'), try_cast(unit_price as decimal(10, 2)), null)
            as read_price
    from (select true as is_current, * from raw_transactions union all select false, * from prior_transactions) extracts
)
