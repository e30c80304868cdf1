WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
), words AS MATERIALIZED (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS word FROM pieces
), counts AS MATERIALIZED (
    SELECT lang, word, count(*) AS f
    FROM (
        SELECT lang, unnest(flatten(list_transform([1, 2, 3], lambda size:
            list_transform(range(1, len(word) - size + 2), lambda i: word[i:i + size - 1])
        ))) AS word
        FROM words)
    GROUP BY lang, word
    HAVING f >= 10
), nested AS (
    SELECT lang, unnest([word[1:2], word[2:3]]) AS word, f FROM counts WHERE len(word) = 3
), cuts AS (
    SELECT lang, word, f AS a, unnest(range(1, len(word))) AS k
    FROM counts c
    WHERE NOT EXISTS (
        FROM nested n WHERE n.lang = c.lang AND n.word = c.word AND 100 * n.f >= 50 * c.f)
), weakest AS (
    SELECT c.lang, array_to_string(c.word, ' ') AS phrase, a, head.f AS l, rest.f AS r,
        (1000000::HUGEINT * a * a // (head.f::HUGEINT * rest.f))::BIGINT AS score
    FROM cuts c
    JOIN counts head ON head.lang = c.lang AND head.word = c.word[:k]
    JOIN counts rest ON rest.lang = c.lang AND rest.word = c.word[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.word ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM weakest
JOIN (SELECT lang, sum(len(word))::BIGINT AS n FROM words GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
