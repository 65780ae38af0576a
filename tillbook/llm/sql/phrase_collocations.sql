WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           unnest(regexp_split_to_array(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
), starts AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words,
           generate_subscripts(words, 1) AS place
    FROM pieces
), counts AS MATERIALIZED (
    SELECT lang, words[place : place + size - 1] AS gram, size, count(*) AS f
    FROM starts, range(1, 4) AS sizes(size)
    WHERE place + size - 1 <= len(words)
    GROUP BY ALL
), totals AS (
    SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE size = 1 GROUP BY lang
), candidates AS (
    SELECT * FROM counts WHERE size >= 2 AND f >= 10
), inner_pairs AS (
    SELECT lang, unnest([gram[1:2], gram[2:3]]) AS gram, f FROM candidates WHERE size = 3
), cuts AS (
    SELECT c.lang, c.gram, c.f AS a, unnest(range(1, c.size)) AS k
    FROM candidates c
    ANTI JOIN inner_pairs p ON p.lang = c.lang AND p.gram = c.gram AND 100 * p.f >= 50 * c.f
), scored AS (
    SELECT c.lang, array_to_string(c.gram, ' ') AS phrase, a, head.f AS l, tail.f AS r,
           (1000000::HUGEINT * a * a // (head.f::HUGEINT * tail.f))::BIGINT AS score
    FROM cuts c
    JOIN counts head ON head.lang = c.lang AND head.gram = c.gram[:k]
    JOIN counts tail ON tail.lang = c.lang AND tail.gram = c.gram[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.gram ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored JOIN totals USING (lang)
QUALIFY rank <= 2000
