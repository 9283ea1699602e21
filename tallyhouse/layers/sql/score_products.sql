-- uses: stage_products, repaired_products
select staged.*, score as data_quality_score
from stage_products staged join repaired_products using (id)
where is_current
