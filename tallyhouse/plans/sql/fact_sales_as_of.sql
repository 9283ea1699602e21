-- uses: dated_sales, dim_customer_history
select id, transaction_id, customer as customer_id,
    (
        select max(version_number)
        from dim_customer_history versions
        where versions.customer_id = customer and sale_date is not null
            and (version_number = 1 or valid_from is null or valid_from::date <= sale_date)
    ) as version_number,
    sale_date as transaction_date, amount
from dated_sales
