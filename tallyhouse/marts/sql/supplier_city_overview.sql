-- uses: supplier_addresses
select city, count(*) as row_count, count(distinct supplier) as supplier_count,
    count(distinct supplier) filter (address is not null) as reachable_count,
    avg(data_quality_score::integer) as mean_score
from supplier_addresses
group by all
