-- Every product row of both extracts with its repaired values and score. "sent" is the raw row.
select is_current, id, sent,
    if(trim(sent.product_id, ' ') > '', trim(sent.product_id, ' '), 'UNKNOWN') as product_id,
    if(trim(sent.product_name, ' ') > '', trim(sent.product_name, ' '), 'UNKNOWN') as product_name,
    if(trim(sent.category, ' ') > '', upper(trim(sent.category, ' ')), 'GENERAL') as category,
    if(trim(sent.brand, ' ') > '', upper(trim(sent.brand, ' ')), 'GENERIC') as brand,
    if(read_price > 0, read_price, 10.00) as price,
    if(identified, 2, 0) + if(trim(sent.product_name, ' ') > '', 2, 0) + if(sent.category > '', 2, 0)
        + if(read_price > 0, 2, 0) as score,
    identified, ifnull(read_price > 0, false) as price_kept
from (
    select is_current, id, extracts as sent,
        ifnull(trim(product_id, ' ') > '', false) as identified,
        if(regexp_full_match(price, '[0-9]+([.][0-9]*)?'), try_cast(price as decimal(10, 2)), null) as read_price
    from (select true as is_current, * from raw_products union all select false, * from prior_products) extracts
)
