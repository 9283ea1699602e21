-- uses: summaries_by_extract
select * exclude (is_current) from summaries_by_extract where is_current
