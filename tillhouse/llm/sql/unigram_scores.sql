-- Every document's tokens, and its log10 probability under add-half unigram counts of the training documents.
-- The table "training" lists the doc_id of those.
WITH tokens AS (
    SELECT
        doc_id,
        doc_id IN (SELECT doc_id FROM training) AS trains,
        unnest(list_append(
            regexp_extract_all(
                translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                '[^\x20\x09-\x0D]+'
            ),
            ''
        )) AS token
    FROM documents
),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE trains GROUP BY token)
SELECT
    doc_id,
    count(*) AS n_tokens,
    count(seen) AS n_known,
    (SELECT sum(seen) FROM counts)::BIGINT AS train_tokens,
    sum(log10((coalesce(seen, 0) + 0.5) / (SELECT sum(seen) + 0.5 * (count(*) + 1) FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id
