WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), windows AS (
    SELECT item_id, least(len(words), 10) AS size,
           unnest(list_transform(range(len(words) - size + 1),
                                 lambda i: array_to_string(words[i + 1 : i + size], ' '))) AS phrase
    FROM texts WHERE item_id IS NOT NULL AND len(words) > 0
), phrases AS (
    SELECT doc_id, size, unnest(range(len(words) - size + 1)) AS first_word,
           unnest(list_transform(range(len(words) - size + 1),
                                 lambda i: array_to_string(words[i + 1 : i + size], ' '))) AS phrase
    FROM texts, (SELECT DISTINCT size FROM windows) WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM (SELECT doc_id, item_id::VARCHAR AS item, first_word + unnest(range(size)) AS word
          FROM phrases JOIN windows USING (phrase, size))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       items IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL
