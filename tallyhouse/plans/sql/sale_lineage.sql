-- uses: fact_sales, findings
with grades as (
    select table_name, lower(record_id) as record, count(*) as findings,
        max(list_position(['LOW', 'MEDIUM', 'HIGH', 'CRITICAL'], severity_level)) as worst
    from findings
    group by all
),
sources as (
    select table_name, id, row_number() over (partition by table_name order by id) as key,
        ifnull(findings, 0) as findings, worst
    from (
        select 'transactions' as table_name, id, lower(transaction_id) as record from dated_sales
        union all select 'customers', id, lower(customer_id) from ods_customers
        union all select 'products', id, lower(product_id) from ods_products
    )
    left join grades using (table_name, record)
)
select row_number() over (order by f.id, customer_key, product_key) as sale_key, amount,
    t.id as transaction_row, c.id as customer_row, p.id as product_row, t.findings as transaction_findings,
    ifnull(c.findings, 0) as customer_findings, ifnull(p.findings, 0) as product_findings,
    ['LOW', 'MEDIUM', 'HIGH', 'CRITICAL'][greatest(t.worst, c.worst, p.worst)] as worst_severity
from sourced_facts f
join (from sources where table_name = 'transactions') t on t.id = f.id
left join (from sources where table_name = 'customers') c on c.key = customer_key
left join (from sources where table_name = 'products') p on p.key = product_key
