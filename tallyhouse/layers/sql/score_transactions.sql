-- uses: stage_transactions, repaired_transactions
select staged.*, score as data_quality_score
from stage_transactions staged join repaired_transactions using (id)
where is_current
