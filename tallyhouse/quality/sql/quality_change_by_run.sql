select id, audit_run_id, table_name, data_quality_percentage, previous_percentage,
    data_quality_percentage - previous_percentage as change_points,
    ifnull(change_points <= -5, false) as sharp_drop
from (
    select *, lag(data_quality_percentage ignore nulls) over (partition by table_name order by audit_timestamp, id)
        as previous_percentage
    from summary_history
)
