-- The best phrases of every language, counted plainly from all runs of one to three words.
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(string_split_regex(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\n\x0B\f\r]')) AS piece
    FROM documents
), words AS (
    SELECT lang, list_filter(string_split_regex(piece, '[ \t]+'), lambda w: w <> '') AS w FROM pieces
), runs AS (
    SELECT lang, size, unnest(list_transform(range(1, len(w) - size + 2), lambda i: array_to_string(w[i : i + size - 1], ' '))) AS run
    FROM words, (VALUES (1), (2), (3)) AS sizes(size)
), counts AS (
    SELECT lang, size, run, count(*) AS f FROM runs GROUP BY ALL
), totals AS (
    SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE size = 1 GROUP BY lang
), candidates AS (
    SELECT *, string_split(run, ' ') AS w FROM counts WHERE size > 1 AND f >= 10
), longer AS (
    SELECT lang, inside, max(f) AS f
    FROM (SELECT lang, f, unnest([array_to_string(w[1:2], ' '), array_to_string(w[2:3], ' ')]) AS inside FROM candidates WHERE size = 3)
    GROUP BY ALL
), cuts AS (
    SELECT c.lang, c.run, c.f, k, array_to_string(w[1:k], ' ') AS head, array_to_string(w[k + 1 :], ' ') AS tail
    FROM candidates c JOIN (VALUES (1), (2)) AS cut(k) ON k < size
), scored AS (
    SELECT c.lang, c.run AS phrase, c.f AS a, l.f AS l, r.f AS r, k, 1000000::HUGEINT * c.f * c.f // (l.f::HUGEINT * r.f) AS score
    FROM cuts c JOIN counts l ON l.lang = c.lang AND l.run = c.head JOIN counts r ON r.lang = c.lang AND r.run = c.tail
), lowest AS (
    SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, k) = 1
), ranked AS (
    SELECT s.*, row_number() OVER (PARTITION BY s.lang ORDER BY score DESC, a DESC, encode(phrase)) AS rank
    FROM lowest s LEFT JOIN longer g ON g.lang = s.lang AND g.inside = s.phrase
    WHERE g.f IS NULL OR 100 * g.f < 50 * a
)
SELECT lang, rank, phrase, a, l, r, n, score::BIGINT AS score FROM ranked JOIN totals USING (lang) WHERE rank <= 2000
