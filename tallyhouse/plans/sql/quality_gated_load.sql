-- uses: ods_transactions, findings
select id, transaction_id,
    count(record_id) as finding_count,
    arg_max(severity_level, list_position(['LOW', 'MEDIUM', 'HIGH', 'CRITICAL'], severity_level)) as worst_severity,
    if(worst_severity in ('HIGH', 'CRITICAL'), 'QUARANTINE', 'PUBLISHED') as destination
from ods_transactions
left join (from findings where table_name = 'transactions') on lower(record_id) = lower(transaction_id)
group by id, transaction_id
