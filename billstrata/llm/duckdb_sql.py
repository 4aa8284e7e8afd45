"""What some of the queries return, stated plainly in DuckDB SQL over the same tables. The tests compare the two."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"


def _shingles_sql(words: str, width: int) -> str:
    starts = (
        f"range(1, greatest(len({words}) - {width - 1}, least(len({words}), 1)) + 1)"
    )
    return f"list_distinct([array_to_string({words}[i : i + {width - 1}], ' ') FOR i IN {starts}])"


BALANCED_SHARDS_SQL = """
WITH sized AS (SELECT doc_id, coalesce(strlen(text), 0) + 1 AS size FROM documents),
cut AS (
    SELECT *, ((2 * sum(size) OVER (ORDER BY doc_id) - size) * 8 // (2 * sum(size) OVER ()))::INTEGER AS shard
    FROM sized
)
SELECT doc_id, size, shard, row_number() OVER (PARTITION BY shard ORDER BY doc_id) - 1 AS slot FROM cut
"""

QUALITY_MEASUREMENTS_SQL = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text, {_WORDS} AS words,
        [line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS start,
        unnest([words[i : i + 2] FOR i IN range(1, len(words) - 1)]) AS phrase
    FROM split
),
twins AS (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
covered AS (SELECT doc_id, count(DISTINCT start + step) AS n FROM twins, range(3) AS steps(step) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""

NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE lowered AS (
    SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents
),
sets AS (SELECT doc_id, {_shingles_sql("words", 3)} AS shingles FROM (SELECT doc_id, {_WORDS} AS words FROM lowered)),
held AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS near, b.doc_id AS far FROM held a JOIN held b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets UNION SELECT doc_id, far FROM reach JOIN links ON other = near
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reach GROUP BY doc_id) USING (doc_id)
"""

_NORMALIZED_WORDS = r"""
regexp_extract_all(regexp_replace(lower(coalesce(text, '')), '[^\pL\pM\pN\x20\x09-\x0D]', '', 'g'), '[\pL\pM\pN]+')
"""

BENCHMARK_CONTAMINATION_SQL = f"""
WITH held AS (
    SELECT doc_id, unnest({_shingles_sql("words", 5)}) AS shingle
    FROM (SELECT doc_id, {_NORMALIZED_WORDS} AS words FROM documents)
),
item_sets AS (
    SELECT item_id, text, {_shingles_sql("words", 5)} AS shingles
    FROM (SELECT DISTINCT item_id, text, {_NORMALIZED_WORDS} AS words FROM benchmark)
),
wanted AS (SELECT item_id, text, len(shingles) AS size, unnest(shingles) AS shingle FROM item_sets),
found AS (
    SELECT doc_id, item_id, count(*) / size AS share FROM held JOIN wanted USING (shingle)
    GROUP BY doc_id, item_id, text, size HAVING share >= 0.8
)
SELECT doc_id, count(share) > 0 AS contaminated, coalesce(max(share), 0) AS containment,
    coalesce(array_to_string(list_sort(list_distinct(list(item_id))), ','), '') AS items
FROM documents LEFT JOIN found USING (doc_id) GROUP BY doc_id
"""

DEDUPLICATED_LINES_SQL = """
WITH lines AS (
    SELECT doc_id, line_no, line, trim(line, ' ' || chr(9) || chr(13)) AS core, [doc_id, line_no] AS place
    FROM (
        SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
        FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
    )
),
firsts AS (SELECT core, min(place) AS first FROM lines WHERE core <> '' GROUP BY core),
-- Two lines are one edit apart if they agree before and after a hole of one character or none.
holes AS (
    SELECT first, hash(core[: cut], core[cut + 1 + width :], cut) AS ends
    FROM firsts, range(length(core) + 1) AS cuts(cut), range(2) AS widths(width)
    WHERE length(core) >= 20 AND cut + width <= length(core)
),
near AS (
    SELECT DISTINCT first AS place, true AS is_near FROM holes QUALIFY first > min(first) OVER (PARTITION BY ends)
),
judged AS (
    SELECT doc_id, line_no, line, coalesce(place > first, false) AS is_exact, coalesce(is_near, false) AS is_near
    FROM lines LEFT JOIN firsts USING (core) LEFT JOIN near USING (place)
)
SELECT doc_id, count(line) AS n_lines,
    count(*) FILTER (is_exact) AS n_exact_repeats, count(*) FILTER (is_near) AS n_near_repeats,
    CASE WHEN n_lines > 0 THEN
        coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT is_exact AND NOT is_near), '')
    END AS text
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""
