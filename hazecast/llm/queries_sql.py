"""Brute-force DuckDB reference implementations of the corpus queries expressible in SQL."""

_CONNECTED_COMPONENTS_CTE = """
reach(other, id) AS (
    SELECT id, id FROM items WHERE id NOT IN (SELECT id FROM links WHERE other < id)
    UNION SELECT reach.other, links.other FROM reach JOIN links USING (id)),
components AS (SELECT id, min(other) AS component_id FROM reach GROUP BY id)
"""

SHINGLE_COMPONENTS = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id AS id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
numbered AS (
    SELECT id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM worded),
shingles AS (
    SELECT DISTINCT id, concat_ws(' ', word,
        lead(word, 1) OVER text, lead(word, 2) OVER text, lead(word, 3) OVER text) AS shingle
    FROM numbered WINDOW text AS (PARTITION BY id ORDER BY place)
    QUALIFY place <= greatest(n - 3, 1)),
items AS (SELECT id, count(shingle) AS size FROM worded LEFT JOIN shingles USING (id) GROUP BY id),
overlapping AS (
    SELECT a.id, b.id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT o.id, o.other FROM overlapping o
    JOIN items a ON a.id = o.id JOIN items b ON b.id = o.other
    WHERE 100 * shared >= 85 * (a.size + b.size - shared)),
{_CONNECTED_COMPONENTS_CTE}
SELECT id AS doc_id, size AS n_shingles, component_id FROM items JOIN components USING (id)
"""

EMBEDDING_COMPONENTS = f"""
WITH RECURSIVE items AS (SELECT vec_id AS id, label, embedding::DOUBLE[] AS vector FROM embeddings),
usable AS MATERIALIZED (
    SELECT * FROM items
    WHERE len(list_filter(vector, lambda x: isfinite(x))) = len(vector)
      AND len(list_filter(vector, lambda x: x != 0)) > 0),
links AS (
    SELECT a.id, b.id AS other FROM usable a JOIN usable b ON a.label = b.label AND a.id != b.id
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.98),
{_CONNECTED_COMPONENTS_CTE}
SELECT id AS vec_id, count(other) AS n_links, component_id, id = component_id AS kept
FROM components LEFT JOIN links USING (id) GROUP BY id, component_id
"""

DEDUPLICATED_LINES = r"""
WITH split AS (SELECT doc_id, string_split(text, chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split),
filled AS (
    SELECT doc_id, place, trim(line, concat(' ', chr(9), chr(11), chr(12), chr(13))) AS content,
        row_number() OVER (PARTITION BY doc_id ORDER BY place) AS rank
    FROM lines WHERE content != ''),
runs AS (
    SELECT head.doc_id, head.place AS top, max(part.place) AS bottom,
        string_agg(part.content, chr(10) ORDER BY part.place) AS run
    FROM filled head, range(1, 4) lengths(n), filled part
    WHERE part.doc_id = head.doc_id AND part.rank BETWEEN head.rank AND head.rank + n - 1
    GROUP BY head.doc_id, head.place, n
    HAVING count(*) = n AND (n = 3 OR len(regexp_extract_all(run, '[^\x20\x09-\x0D]+')) >= 50)),
later AS (SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, top) > 1),
doomed AS (
    SELECT DISTINCT doc_id, unnest(range(top, bottom + 1)) AS place, true AS gone FROM later),
rebuilt AS (
    SELECT doc_id, count(gone)::INT AS removed,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (gone IS NULL), '') AS text
    FROM lines LEFT JOIN doomed USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, rebuilt.text, coalesce(removed, 0) AS removed_lines
FROM documents LEFT JOIN rebuilt USING (doc_id)
"""

_LOWERCASE_TEXT_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

IMPORTANCE_SAMPLE = rf"""
WITH texts AS (
    SELECT doc_id, text, false AS is_target FROM documents
    UNION ALL SELECT NULL, text, true FROM benchmark),
words AS MATERIALIZED (
    SELECT doc_id, is_target,
        unnest(regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS word
    FROM texts),
spelt AS (
    SELECT word, flatten(list_transform(regexp_extract_all(hex(encode(word)), '..'),
        lambda byte: list_transform(range(8), lambda n: ('0x' || byte)::BIGINT >> n & 1))) AS bits
    FROM (SELECT DISTINCT word FROM words)),
hashed AS (
    SELECT word, xor(4294967295, list_reduce(list_prepend(4294967295, bits),
        lambda crc, b: xor(crc >> 1, (xor(crc, b) & 1) * 3988292384))) % 10000 AS bucket
    FROM spelt),
features AS MATERIALIZED (SELECT * FROM words JOIN hashed USING (word)),
counts AS (
    SELECT bucket, count(*) FILTER (NOT is_target) AS s, count(*) FILTER (is_target) AS t
    FROM features GROUP BY bucket),
gains AS (
    SELECT bucket, floor(1000 * ln((t + 1)::DOUBLE * (sum(s) OVER () + 10000)
        / ((s + 1)::DOUBLE * (sum(t) OVER () + 10000))))::BIGINT AS gain
    FROM counts),
weighed AS (
    SELECT doc_id, count(gain) AS n_features, coalesce(sum(gain), 0)::BIGINT AS weight,
        ('0x' || sha256('2024:' || doc_id)[:8])::BIGINT::DOUBLE AS h
    FROM documents LEFT JOIN features USING (doc_id) LEFT JOIN gains USING (bucket)
    GROUP BY doc_id),
scored AS (
    SELECT doc_id, n_features, weight,
        weight + floor(-1000 * ln(-ln((h + 0.5) / 4294967296)))::BIGINT AS score
    FROM weighed),
drawn AS (
    SELECT doc_id, row_number() OVER (ORDER BY score DESC, doc_id) AS rank
    FROM scored WHERE n_features >= 20 QUALIFY rank <= 10 * count(*) OVER () // 100)
SELECT * FROM scored LEFT JOIN drawn USING (doc_id)
"""

LANGUAGE_COLLOCATIONS = rf"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
        unnest(regexp_split_to_array({_LOWERCASE_TEXT_SQL}, '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents),
worded AS (
    SELECT lang, row_number() OVER () AS id, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM pieces),
placed AS (
    SELECT lang, id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM worded),
ahead AS (
    SELECT lang, list_filter([word, lead(word, 1) OVER piece, lead(word, 2) OVER piece],
        lambda own: own IS NOT NULL) AS words
    FROM placed WINDOW piece AS (PARTITION BY id ORDER BY place)),
counts AS MATERIALIZED (
    SELECT lang, words[:size] AS words, count(*) AS f
    FROM ahead, range(1, 4) sizes(size) WHERE size <= len(ahead.words) GROUP BY ALL),
totals AS (SELECT lang, count(*) AS n FROM placed GROUP BY lang),
candidates AS (SELECT * FROM counts WHERE len(words) >= 2 AND f >= 10),
within AS (SELECT lang, unnest([words[:-2], words[2:]]) AS words, f AS longer FROM candidates),
whole AS (
    SELECT * FROM candidates c ANTI JOIN within w
        ON c.lang = w.lang AND c.words = w.words AND 100 * longer >= 50 * f),
cuts AS (
    SELECT lang, array_to_string(words, ' ') AS phrase, f AS a, k,
        words[:k] AS head, words[k + 1:] AS rest
    FROM whole, range(1, 3) places(k) WHERE k < len(words)),
scored AS (
    SELECT cuts.lang, phrase, a, l.f AS l, r.f AS r,
        (1000000::HUGEINT * a * a // (l.f::HUGEINT * r.f))::BIGINT AS score
    FROM cuts JOIN counts l ON l.lang = cuts.lang AND l.words = head
    JOIN counts r ON r.lang = cuts.lang AND r.words = rest
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, phrase ORDER BY score, k) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored JOIN totals USING (lang) QUALIFY rank <= 2000
"""
