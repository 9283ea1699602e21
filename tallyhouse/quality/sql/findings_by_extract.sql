-- uses: customer_checks, product_checks, transaction_checks, supplier_checks, orphan_checks
-- The failed checks. is_current tells from which extract the cleansed side comes.
select is_current, table_name, record_id, checked.field as field_name,
    split_part(checked.verdict, '/', 1) as issue_type,
    checked.original as original_value,
    checked.cleaned as cleaned_value,
    split_part(checked.verdict, '/', 2) as severity_level
from (
    from customer_checks union all from product_checks union all from transaction_checks
    union all from supplier_checks union all from orphan_checks
)
where checked.verdict is not null
