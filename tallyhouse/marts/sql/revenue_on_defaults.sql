-- uses: dated_sales
select *, revenue::double / nullif(sum(revenue) over (), 0)::double as revenue_share
from (
    select not quantity_kept as quantity_defaulted, not price_kept as price_defaulted,
        if(trim(sent.transaction_date, ' ') > '', if(sale_date is null, 'UNREADABLE', 'GIVEN'), 'DEFAULTED')
            as date_status,
        count(*) as transaction_count, ifnull(sum(amount), 0)::decimal(24, 2) as revenue
    from dated_sales
    group by all
)
