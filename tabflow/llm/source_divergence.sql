-- Distances between the sources of each language and the terms each source overuses,
-- stated directly over documents(text, lang, source).
WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM documents
), words AS (
    SELECT doc, lang, source, unnest(terms) AS term FROM docs
), vocabulary AS (
    SELECT lang, term, COUNT(*) AS lang_n FROM words GROUP BY lang, term HAVING COUNT(DISTINCT doc) >= 30
), sources AS (
    SELECT DISTINCT lang, source FROM docs
), counts AS (
    SELECT s.lang, s.source, v.term, v.lang_n, COUNT(w.doc) AS n
    FROM sources s JOIN vocabulary v USING (lang) LEFT JOIN words w USING (lang, source, term) GROUP BY ALL
), shares AS (
    SELECT lang, source, term, n,
           1 + (1000000000::HUGEINT * (n + 5)) // (SUM(n) OVER (PARTITION BY lang, source) + 5 * COUNT(*) OVER (PARTITION BY lang, source)) AS p,
           1 + (1000000000::HUGEINT * (lang_n + 5)) // (SUM(lang_n) OVER (PARTITION BY lang, source) + 5 * COUNT(*) OVER (PARTITION BY lang, source)) AS q
    FROM counts
), distances AS (
    SELECT a.lang, a.source, b.source AS item, SUM(abs(a.p - b.p)) AS value
    FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL
), found AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(d.value, 0) AS value
    FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN distances d ON d.lang = a.lang AND d.source = a.source AND d.item = b.source
    UNION ALL
    SELECT lang, source, 'term', term, p - q FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM found
QUALIFY part = 'pair' OR rank <= 50
