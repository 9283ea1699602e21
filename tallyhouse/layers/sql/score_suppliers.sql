-- uses: stage_suppliers, repaired_suppliers
select staged.*, score as data_quality_score
from stage_suppliers staged join repaired_suppliers using (id)
where is_current
