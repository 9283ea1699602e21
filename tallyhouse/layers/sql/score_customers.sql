-- uses: stage_customers, repaired_customers
select staged.*, score as data_quality_score
from stage_customers staged join repaired_customers using (id)
where is_current
