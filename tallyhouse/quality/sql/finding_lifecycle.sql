with runs as (
    select audit_run_id, row_number() over (order by min(audit_timestamp), audit_run_id) as run
    from audit_history
    where audit_run_id is not null
    group by audit_run_id
), seen as (
    select distinct run, table_name, [lower(record_id), field_name, issue_type] as defect
    from audit_history join runs using (audit_run_id)
), present as (
    select *, run = min(run) over (partition by table_name, defect) as is_new from seen
), inherited as (
    select run + 1 as run, table_name, defect, true as was_open from seen
)
select audit_run_id, table_name,
    count(*) filter (is_new) as new_defects,
    count(*) filter (not is_new and was_open) as continuing_defects,
    count(*) filter (not is_new and was_open is null) as returned_defects,
    count(*) filter (is_new is null) as gone_defects
from present full join inherited using (run, table_name, defect) join runs using (run)
group by all
