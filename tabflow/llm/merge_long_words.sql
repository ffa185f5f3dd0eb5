-- Byte-pair encoding of very long words, from the same tables as merge_words.sql and with
-- the same result, in steps that contract more than one pair of a word.
--
-- Where a merged token cannot itself start an earlier merge ("safe"), a step contracts all
-- its pairs from left to right that do not overlap.  A contracted pair keeps its first row;
-- the second row's id becomes null.
WITH RECURSIVE tokens(word, pos, id) USING KEY (word, pos) AS (
    SELECT word, pos, id FROM symbols
    UNION ALL
    (WITH pair AS (
        SELECT word, pos, id, lead(id) OVER w AS next_id, row_number() OVER w AS place
        FROM tokens WHERE id IS NOT NULL
        WINDOW w AS (PARTITION BY word ORDER BY pos)
    ), ranked AS (
        SELECT word, place, merged, safe FROM pair JOIN merges ON l = id AND r = next_id
    ), lowest AS (
        SELECT word, min(merged * 4294967296 + place) AS first FROM ranked GROUP BY word
    ), hit AS (
        SELECT word, place, merged,
               place - row_number() OVER (PARTITION BY word ORDER BY place) AS island
        FROM ranked JOIN lowest USING (word)
        WHERE merged = first // 4294967296 AND (safe OR place = first % 4294967296)
    ), turn AS (
        SELECT *, row_number() OVER (PARTITION BY word, island ORDER BY place) AS nth FROM hit
    ), change AS (
        SELECT word, place, merged AS id FROM turn WHERE nth % 2 = 1
        UNION ALL
        SELECT word, place + 1, NULL FROM turn WHERE nth % 2 = 1
    )
    SELECT word, pos, CASE WHEN change.place IS NULL THEN pair.id ELSE change.id END
    FROM pair SEMI JOIN lowest USING (word) LEFT JOIN change USING (word, place))
)
SELECT word, list(id::INTEGER ORDER BY pos) AS ids FROM tokens WHERE id IS NOT NULL GROUP BY word ORDER BY word
