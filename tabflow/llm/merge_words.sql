-- Byte-pair encoding of many words at once.
--
-- symbols(word, pos, id): one row per byte, with the id of that byte's token.
-- merges(l, r, merged, safe): every pair of tokens whose joined bytes are a token too.
--
-- Each step lists every word's token positions, joins them with the merge table and
-- contracts the leftmost pair of the lowest merged id.  A word without a pair drops out;
-- its shortest row is its encoding.
WITH RECURSIVE tokens(word, ids) AS (
    SELECT word, list(id ORDER BY pos) FROM symbols GROUP BY word
    UNION ALL
    (WITH pair AS (
        SELECT word, unnest(ids) AS id, unnest(ids[2:]) AS next_id, generate_subscripts(ids, 1) AS place
        FROM tokens
    ), lowest AS (
        SELECT word, min(merged * 4294967296 + place) AS first
        FROM pair JOIN merges ON l = id AND r = next_id GROUP BY word
    ), turn AS (
        SELECT word, ids, first // 4294967296 AS merged, first % 4294967296 AS place
        FROM tokens JOIN lowest USING (word)
    )
    SELECT word, ids[:place - 1] || [merged::INTEGER] || ids[place + 2:] FROM turn)
)
SELECT word, arg_min(ids, len(ids)) AS ids FROM tokens GROUP BY word ORDER BY word
