"""Reference implementations in plain DuckDB SQL of those ``queries`` that SQL can express. Not designed to scale."""

from cardsieve.llm.quality import INSULTS

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_NON_WHITESPACE_PATTERN = r"'[^\x20\x09-\x0D]+'"

BENCHMARK_CONTAMINATION_SQL = f"""
WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_WORDS_SQL} AS words, least(len(words), 13) AS size FROM benchmark),
windows AS (
    SELECT item_id, size, unnest([array_to_string(words[n + 1 : n + size], ' ') FOR n IN range(len(words) - size + 1)])
           AS phrase
    FROM items WHERE size > 0
),
stretches AS (
    SELECT doc_id, size, unnest(range(len(words) - size + 1)) AS place,
           unnest([array_to_string(words[n + 1 : n + size], ' ') FOR n IN range(len(words) - size + 1)]) AS phrase
    FROM docs, (SELECT DISTINCT size FROM windows)
),
hit_words AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + size)) AS word
    FROM stretches JOIN windows USING (phrase, size)
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS covered, count(DISTINCT item) AS quoted,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listing
    FROM hit_words GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(covered, 0) AS n_hit, coalesce(quoted, 0) AS n_items,
       sha256(coalesce(listing, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE docs AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_NON_WHITESPACE_PATTERN}) AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[n + 1 : n + 2], ' ') FOR n IN range(greatest(len(words) - 1, 1))]) AS shingle
    FROM docs WHERE len(words) > 0
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT one.doc_id AS here, other.doc_id AS there
    FROM sized AS one JOIN sized AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
),
reach AS (
    SELECT doc_id, doc_id AS reached FROM docs
    UNION
    SELECT doc_id, there FROM reach JOIN links ON reached = here
)
SELECT doc_id, coalesce(min(size), 0) AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reach LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)
GROUP BY doc_id
"""

QUALITY_VERDICTS_SQL = rf"""
WITH docs AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, {_NON_WHITESPACE_PATTERN}) AS words,
           [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, {_NON_WHITESPACE_PATTERN})] AS lines,
           [word FOR word IN {_WORDS_SQL} IF regexp_full_match(word, '({"|".join(INSULTS)})s?')] AS insults
    FROM documents
),
windows AS (
    SELECT doc_id, unnest(range(len(words) - 7)) AS place,
           unnest([array_to_string(words[n + 1 : n + 8], ' ') FOR n IN range(len(words) - 7)]) AS phrase
    FROM docs
),
repeated AS (SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
repeats AS (
    SELECT doc_id, count(DISTINCT word) AS covered
    FROM (SELECT doc_id, unnest(range(place, place + 8)) AS word FROM repeated) GROUP BY doc_id
),
ledger AS (
    SELECT doc_id, len(words) AS n_words, coalesce(list_sum([length(word) FOR word IN words]), 0)::BIGINT AS word_chars,
           len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(covered, 0) AS n_repeat_words,
           len(lines) AS n_lines,
           len([1 FOR line IN lines IF regexp_matches(line, '[.!?"''”»。！？][\x20\x09-\x0D]*$')])
           AS n_sentence_lines,
           len([1 FOR n IN range(1, len(words)) IF words[n] = words[n + 1]]) AS n_doubled_words, len(insults) AS n_insults
    FROM docs LEFT JOIN repeats USING (doc_id)
),
judged AS (
    SELECT *,
           [n_words < 20, 100 * n_repeat_words > 30 * n_words, 10 * n_symbols > n_words, 2 * n_dup_lines > n_lines,
            100 * n_doubled_words > 30 * n_words, word_chars < 2 * n_words, word_chars > 20 * n_words, n_words < 50,
            n_words > 100000, 100 * n_dup_lines > 30 * n_lines, 100 * n_sentence_lines < 12 * n_lines,
            n_insults >= 2 AND 1000 * n_insults >= n_words] AS fails,
           list_append(fails[1:7], fails[12]) AS objections,
           ['too_few_words', 'repeated_wording', 'many_symbols', 'mostly_repeated_lines', 'stuttering', 'tiny_words',
            'huge_words', 'abusive_language'] AS standard
    FROM ledger
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, fails[1] OR fails[2] AS base_failed,
       NOT list_contains(objections, true) AS kept, n_lines, n_sentence_lines, n_doubled_words, n_insults,
       list_sum([fails[n + 1]::BIGINT << n FOR n IN range(12)])::BIGINT AS failure_bits, 4 AS policy_version,
       coalesce(array_to_string([standard[n] FOR n IN range(1, 9) IF objections[n]], ','), '') AS failed_rules
FROM judged
"""
