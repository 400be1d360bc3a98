"""DuckDB reference queries for some of the corpus jobs, run against views of the input tables."""

EXACT_COPIES = r"""
with normalised as (
    select doc_id, length(coalesce(text, '')) as n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') as content
    from documents
)
select doc_id,
       first_value(doc_id) over (partition by content order by n_chars desc, doc_id) as keep_id,
       count(*) over (partition by content) as group_size,
       doc_id = keep_id as kept,
       sha256(content) as text_sha256
from normalised
"""

ARCHIVED_PAGES = """
with payloads as (
    select page_id, coalesce(html, '') as payload,
           max(page_id) over (partition by coalesce(html, '')) as last_id
    from pages
)
select page_id, strlen(payload) as payload_bytes, sha1(payload) as payload_digest,
       if(payload_bytes >= 1000 and page_id < last_id, 'revisit', 'response') as record_type,
       if(record_type = 'revisit', last_id, null) as refers_to
from payloads
"""

NEAR_COPIES = r"""
with recursive words as (
    select doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') as list
    from documents
), shingles as (
    select distinct doc_id, unnest(list_transform(
        generate_series(1, greatest(len(list) - 3, 1)),
        lambda i: concat_ws(' ', list[i], list[i + 1], list[i + 2], list[i + 3]))) as shingle
    from words where len(list) > 0
), sizes as (
    select doc_id, count(shingle) as size
    from documents left join shingles using (doc_id) group by 1
), links as (
    select a, b
    from (select x.doc_id as a, y.doc_id as b, count(*) as common
          from shingles x join shingles y using (shingle) group by 1, 2)
    join sizes x on x.doc_id = a join sizes y on y.doc_id = b
    where 100 * common >= 80 * (x.size + y.size - common)
), reachable(doc_id, other) as (
    select doc_id, doc_id from documents
    union
    select doc_id, b from reachable join links on a = other
)
select doc_id, size as n_shingles, min(other) as component_id, doc_id = min(other) as kept
from reachable join sizes using (doc_id) group by 1, 2
"""
