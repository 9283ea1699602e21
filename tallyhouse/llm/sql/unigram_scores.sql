-- Each document's add-one unigram score. The table held_out lists the documents that are not learned from.
with tokens as (
    select doc_id, unnest(list_append(regexp_extract_all(lowered, '[^\x20\x09-\x0D]+'), chr(10))) as token
    from (
        select doc_id,
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as lowered
        from documents
    )
),
counts as (select token, count(*) as seen from tokens anti join held_out using (doc_id) group by token),
totals as (select coalesce(sum(seen), 0)::bigint as train_tokens, count(*) as distinct_tokens from counts)
select doc_id, count(*) as n_tokens, count(seen) as n_known, (select train_tokens from totals) as train_tokens,
    sum(log10((coalesce(seen, 0) + 1) / (select train_tokens + distinct_tokens + 1 from totals))) as base_score
from tokens left join counts using (token)
group by doc_id
