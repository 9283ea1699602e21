-- uses: findings_by_extract
select * exclude (is_current) from findings_by_extract where is_current
