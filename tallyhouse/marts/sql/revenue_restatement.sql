-- uses: sourced_facts, earlier_sourced_facts
with sales as (
    select is_new, id, date_trunc('month', transaction_date)::date as sale_month, ifnull(amount, 0) as amount,
        count(*) as facts
    from (select true as is_new, * from sourced_facts union all select false, * from earlier_sourced_facts)
    group by all
),
entries as (
    select own.sale_month, own.is_new, own.amount * own.facts as revenue,
        case when other.id is null then 'alone' when own.sale_month is distinct from other.sale_month then 'moved'
            else 'stayed' end as fate,
        (own.amount - other.amount) * other.facts as corrected,
        revenue - other.amount * other.facts - corrected as rematched
    from sales own left join sales other on other.id = own.id and other.is_new != own.is_new
)
select sale_month, ifnull(columns(* exclude (sale_month)), 0)::decimal(24, 2)
from (
    select sale_month,
        sum(revenue) filter (not is_new) as old_revenue,
        sum(revenue) filter (is_new and fate = 'alone') as added,
        sum(revenue) filter (not is_new and fate = 'alone') as removed,
        sum(revenue) filter (is_new and fate = 'moved') as moved_in,
        sum(revenue) filter (not is_new and fate = 'moved') as moved_out,
        sum(corrected) filter (is_new and fate = 'stayed') as corrected,
        sum(rematched) filter (is_new and fate = 'stayed') as rematched,
        sum(revenue) filter (is_new) as new_revenue
    from entries
    group by sale_month
)
