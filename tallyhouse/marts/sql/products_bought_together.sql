-- uses: dated_sales
with lines as (
    select distinct [customer, replace(transaction_date, 'T', ' ')] as checkout, product
    from dated_sales
    where 'unknown' not in (customer, product)
        and regexp_full_match(transaction_date, '\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d')
), counted as (
    select *, count(*) over (partition by product) as checkouts from lines
)
select a.product as product_a, b.product as product_b, count(*) as pair_checkouts,
    a.checkouts as a_checkouts, b.checkouts as b_checkouts,
    count(*) * (select count(distinct checkout) from lines) / (a.checkouts * b.checkouts) as lift
from counted a join counted b on a.checkout = b.checkout and a.product < b.product
group by a.product, b.product, a.checkouts, b.checkouts
having count(*) >= 2
