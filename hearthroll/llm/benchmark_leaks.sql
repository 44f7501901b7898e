WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION
    SELECT true, item_id, text FROM benchmark WHERE item_id IS NOT NULL
), words AS (
    SELECT is_item, id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D[:punct:]]+'
    ) AS w
    FROM texts
), sets AS (
    SELECT is_item, id, list_distinct(
        list_transform(range(len(w) - 4), lambda i: array_to_string(w[i + 1 : i + 5], ' '))
    ) AS shingles
    FROM words
), postings AS (
    SELECT is_item, id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
)
SELECT d.id AS doc_id, i.id AS item_id, i.size AS n_shingles, count(*) AS n_shared, count(*) / i.size AS containment
FROM postings d JOIN postings i ON d.shingle = i.shingle AND i.is_item AND NOT d.is_item
GROUP BY d.id, i.id, i.size
HAVING 100 * count(*) >= 75 * i.size
