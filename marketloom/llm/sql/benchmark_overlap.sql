with texts as (
    select false as is_item, doc_id as id, text from documents
    union all
    select true, item_id, text from benchmark
),
words as (
    select is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) as words
    from texts
),
item_windows as (
    select id::varchar as item_id, least(len(words), 10) as width,
        unnest(list_transform(range(1, len(words) - width + 2), lambda i: array_to_string(words[i:i + width - 1], ' ')))
            as passage
    from words
    where is_item and len(words) > 0
),
placed as (
    select id as doc_id, unnest(words) as word, generate_subscripts(words, 1) as place from words where not is_item
),
ahead as (
    select doc_id, place,
        list(word) over (partition by doc_id order by place rows between current row and 9 following) as next_words
    from placed
),
document_windows as (
    select doc_id, place, width, array_to_string(next_words[1:width], ' ') as passage
    from ahead join (select distinct width from item_windows) on width <= len(next_words)
),
hits as (
    select doc_id, item_id, unnest(range(place, place + width)) as place
    from document_windows join item_windows using (width, passage)
),
totals as (
    select doc_id, count(distinct place) as n_hit, count(distinct item_id) as n_items,
        string_agg(distinct item_id, ',' order by item_id) as item_ids
    from hits
    group by doc_id
)
select id as doc_id, len(words) as n_words, coalesce(n_hit, 0) as n_hit, coalesce(n_items, 0) as n_items,
    sha256(coalesce(item_ids, '')) as items_sha256, totals.n_hit is not null as contaminated
from words left join totals on id = totals.doc_id
where not is_item
