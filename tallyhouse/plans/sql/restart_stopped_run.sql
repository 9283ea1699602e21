-- uses: warehouse_full_run
select table_name, if(table_name = 'fact_sales' or starts_with(table_name, 'dm_'), 0, row_count) as rows_at_stop,
    row_count, total_amount
from warehouse_full_run
where table_name != 'etl_control_log'
