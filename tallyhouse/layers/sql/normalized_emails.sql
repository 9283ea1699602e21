-- uses: repaired_suppliers
select id, sent.email as raw_email, email from repaired_suppliers where is_current
