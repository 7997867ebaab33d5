"""Reference SQL (DuckDB dialect) stating what the corpus jobs return.

Each constant is a complete query over views named after the input tables
(``corpus_lines``, ``label_list``). They are the specification the tests compare the
Spark jobs against; they are not used to run the jobs.
"""

from embag.functions.text import PY_WHITESPACE

# The whitespace characters Python's str.strip() removes, as a DuckDB expression.
_WS = " || ".join(f"chr({ord(c)})" for c in PY_WHITESPACE)

PARSED_LINES_CTE = f"""
lines AS (
  SELECT DISTINCT ON (line_id) line_id, file_name, line_no, line FROM corpus_lines ORDER BY line_id
),
cleaned AS (
  SELECT line_id, file_name, line_no, line,
         trim(CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END, {_WS}) AS clean
  FROM lines
),
classified AS (
  SELECT *, CASE WHEN length(clean) = 0 THEN 'blank'
                 WHEN strpos(clean, chr(9)) = 0 THEN 'malformed'
                 ELSE 'kept' END AS status
  FROM cleaned
),
corpus AS (
  SELECT line_id AS row_id, file_name, line_no,
         split_part(clean, chr(9), 1) AS text, split_part(clean, chr(9), 2) AS label
  FROM classified WHERE status = 'kept'
),
ordered AS (
  SELECT *, row_number() OVER (ORDER BY file_name, line_no) - 1 AS pos FROM corpus
)"""

WORD_COUNTS_CTE = PARSED_LINES_CTE + """,
occ AS (
  SELECT row_id, pos, generate_subscripts(toks, 1) - 1 AS tpos, unnest(toks) AS word
  FROM (SELECT row_id, pos, string_split(text, ' ') AS toks FROM ordered)
),
wc AS (
  SELECT word, count(*) AS n,
         arg_min(row_id, pos::HUGEINT * 2147483648 + tpos) AS first_row,
         min(pos::HUGEINT * 2147483648 + tpos) AS fk
  FROM occ GROUP BY word
)"""


def _vocab_cte(size: int, name: str = "vocab") -> str:
    return f""",
{name} AS (
  SELECT * FROM (VALUES ('[PAD]', 0::BIGINT), ('[UNK]', 1::BIGINT)) AS r(word, word_id)
  UNION ALL
  SELECT word, (row_number() OVER (ORDER BY n DESC, fk) + 1)::BIGINT AS word_id
  FROM (SELECT * FROM wc WHERE word NOT IN ('[PAD]', '[UNK]') ORDER BY n DESC, fk LIMIT {size - 2})
)"""


VOCAB_CTE = WORD_COUNTS_CTE + _vocab_cte(10000)

LABEL_INDEX_CTE = """,
label_index AS (
  SELECT (row_number() OVER (ORDER BY label) - 1)::BIGINT AS label_id, label
  FROM (SELECT DISTINCT label FROM corpus)
)"""

SUPPLIED_LABELS_CTE = f""",
supplied AS (
  SELECT label_pos::BIGINT AS label_id, rtrim(label, {_WS}) AS label FROM label_list
)"""

ENCODED_CTE = VOCAB_CTE + """,
encoded AS (
  SELECT o.row_id, list(coalesce(v.word_id, 1) ORDER BY o.tpos) AS word_ids
  FROM occ o LEFT JOIN vocab v ON o.word = v.word GROUP BY o.row_id
),
padded AS (
  SELECT row_id, list_resize(word_ids[1:32], 32, 0) AS ids FROM encoded
)"""

BIGRAM = "list_transform(ids, lambda x, i: ((CASE WHEN i > 1 THEN ids[i - 1] ELSE 0 END)::HUGEINT * 10600202) % {n})"
TRIGRAM = (
    "list_transform(ids, lambda x, i: ((CASE WHEN i > 2 THEN ids[i - 2] ELSE 0 END)::HUGEINT * 10600202 * 13800202"
    " + (CASE WHEN i > 1 THEN ids[i - 1] ELSE 0 END)::HUGEINT * 10600202) % {n})"
)

PARSE_TEXT_LABEL = "WITH " + PARSED_LINES_CTE + """
SELECT line_id, CASE WHEN status = 'kept' THEN split_part(clean, chr(9), 1) END AS text,
       CASE WHEN status = 'kept' THEN split_part(clean, chr(9), 2) END AS label,
       status = 'malformed' AS malformed
FROM classified WHERE status <> 'blank'"""

DROP_BLANK_LINES = "WITH " + PARSED_LINES_CTE + """
SELECT line_id, clean AS line FROM classified WHERE status <> 'blank'"""

MALFORMED_LINE_REPORT = "WITH " + PARSED_LINES_CTE + """
SELECT file_name, count(*)::BIGINT AS n_lines,
       count(*) FILTER (WHERE status = 'blank')::BIGINT AS n_blank,
       count(*) FILTER (WHERE status = 'malformed')::BIGINT AS n_malformed,
       count(*) FILTER (WHERE status = 'kept')::BIGINT AS n_kept
FROM classified GROUP BY file_name"""

INGEST_LABELED_CORPUS = "WITH " + PARSED_LINES_CTE + """
SELECT row_id, file_name, line_no, text, label FROM corpus"""

TOKENIZE_TEXT = "WITH " + PARSED_LINES_CTE + """
SELECT row_id, string_split(text, ' ') AS tokens FROM corpus"""

BUILD_LABEL_INDEX = "WITH " + PARSED_LINES_CTE + LABEL_INDEX_CTE + """
SELECT label_id, label FROM label_index"""

WORD_COUNTS = "WITH " + WORD_COUNTS_CTE + """
SELECT word, n::BIGINT AS n, first_row::BIGINT AS first_row, (fk % 2147483648)::BIGINT AS first_pos FROM wc"""

BUILD_VOCAB = "WITH " + VOCAB_CTE + """
SELECT word, word_id FROM vocab"""

ENCODE_TOKENS = "WITH " + ENCODED_CTE + """
SELECT row_id, word_ids FROM encoded"""

PAD_TRUNCATE = "WITH " + ENCODED_CTE + """
SELECT row_id, ids FROM padded"""

BIGRAM_HASH = "WITH " + ENCODED_CTE + f"""
SELECT row_id, {BIGRAM.format(n=200000)}::BIGINT[] AS bigram_ids FROM padded"""

TRIGRAM_HASH = "WITH " + ENCODED_CTE + f"""
SELECT row_id, {TRIGRAM.format(n=200000)}::BIGINT[] AS trigram_ids FROM padded"""

FEATURES_CTE = ENCODED_CTE + LABEL_INDEX_CTE + f""",
features AS (
  SELECT p.row_id, li.label_id, p.ids AS word_ids,
         {BIGRAM.format(n=200000)}::BIGINT[] AS bigram_ids,
         {TRIGRAM.format(n=200000)}::BIGINT[] AS trigram_ids
  FROM padded p JOIN corpus c ON p.row_id = c.row_id JOIN label_index li ON c.label = li.label
)"""

FEATURIZE_CORPUS = "WITH " + FEATURES_CTE + """
SELECT row_id, label_id, word_ids, bigram_ids, trigram_ids FROM features"""

ENCODE_LABELS = "WITH " + PARSED_LINES_CTE + SUPPLIED_LABELS_CTE + """
SELECT c.row_id, coalesce(s.label_id, 0)::BIGINT AS label_id, s.label_id IS NULL AS unknown
FROM corpus c LEFT JOIN supplied s ON c.label = s.label"""

DECODE_LABELS = "WITH " + PARSED_LINES_CTE + SUPPLIED_LABELS_CTE + """,
enc AS (SELECT c.row_id, coalesce(s.label_id, 0)::BIGINT AS label_id FROM corpus c LEFT JOIN supplied s ON c.label = s.label)
SELECT e.row_id, e.label_id, s.label AS class FROM enc e LEFT JOIN supplied s ON e.label_id = s.label_id"""

SPLIT_COUNTS = "WITH " + PARSED_LINES_CTE + """,
n AS (SELECT count(*)::BIGINT AS n FROM corpus),
s AS (SELECT n, floor(n::DOUBLE * 0.7::DOUBLE)::BIGINT AS a, floor(n::DOUBLE * 0.1::DOUBLE)::BIGINT AS b FROM n)
SELECT 'train' AS split, a AS n FROM s UNION ALL SELECT 'validation', b FROM s
UNION ALL SELECT 'test', n - a - b FROM s UNION ALL SELECT 'total', n FROM s"""

ASSIGN_BATCHES = "WITH " + PARSED_LINES_CTE + """
SELECT row_id, (pos // 32)::BIGINT AS batch_id FROM ordered"""

HEAD_TEXTS = "WITH " + PARSED_LINES_CTE + """
SELECT pos::BIGINT AS "index", text FROM ordered WHERE pos < 100"""

EXPORT_SCORING_FOLDER = "WITH " + PARSED_LINES_CTE + """
SELECT pos::VARCHAR AS name, text FROM ordered WHERE pos < 100"""

TEXT_LENGTH_STATS = "WITH " + PARSED_LINES_CTE + """,
l AS (SELECT len(string_split(text, ' ')) AS len FROM corpus)
SELECT count(*)::BIGINT AS n_rows, sum(len)::BIGINT AS n_tokens, floor(sum(len) / count(*))::BIGINT AS avg_len,
       median(len)::DOUBLE AS median_len FROM l"""

LABEL_DISTRIBUTION = "WITH " + PARSED_LINES_CTE + """
SELECT label, count(*)::BIGINT AS n, count(*) / (SELECT count(*) FROM corpus) AS share FROM corpus GROUP BY label"""

OOV_RATE_BY_LABEL = "WITH " + ENCODED_CTE + """,
per AS (
  SELECT c.label, len(e.word_ids) AS nt, len(list_filter(e.word_ids, lambda x: x = 1)) AS nu
  FROM encoded e JOIN corpus c ON e.row_id = c.row_id
)
SELECT label, sum(nt)::BIGINT AS n_tokens, sum(nu)::BIGINT AS n_unknown, sum(nu) / sum(nt) AS oov_rate
FROM per GROUP BY label"""

VOCAB_COVERAGE_CURVE = "WITH " + WORD_COUNTS_CTE + """,
ranked AS (
  SELECT n, row_number() OVER (ORDER BY n DESC, fk) AS r FROM wc WHERE word NOT IN ('[PAD]', '[UNK]')
),
sizes AS (SELECT unnest([1000, 5000, 10000, 20000, 50000]) AS vocab_size)
SELECT s.vocab_size::INTEGER AS vocab_size,
       (2 + (SELECT count(*) FROM ranked WHERE r <= s.vocab_size - 2))::BIGINT AS n_words,
       coalesce((SELECT sum(n) FROM ranked WHERE r <= s.vocab_size - 2), 0) / (SELECT sum(n) FROM wc) AS covered
FROM sizes s"""

LABEL_LIST_CHECK = "WITH " + PARSED_LINES_CTE + SUPPLIED_LABELS_CTE + """,
counts AS (SELECT label, count(*) AS n FROM corpus GROUP BY label)
SELECT coalesce(c.label, s.label) AS label, s.label_id::BIGINT AS label_id, coalesce(c.n, 0)::BIGINT AS n_rows,
       CASE WHEN c.label IS NOT NULL AND s.label IS NOT NULL THEN 'ok'
            WHEN s.label IS NULL THEN 'missing_from_list' ELSE 'unused' END AS status
FROM counts c FULL OUTER JOIN supplied s ON c.label = s.label"""

LABEL_FILE_ROUNDTRIP = "WITH " + SUPPLIED_LABELS_CTE.lstrip(",") + """
SELECT label_id, label FROM supplied"""

VOCAB_FILE_ROUNDTRIP = BUILD_VOCAB

PREPARE_DATASET_BUNDLE = "WITH " + PARSED_LINES_CTE + LABEL_INDEX_CTE + """
SELECT c.row_id, c.text, c.label, li.label_id FROM corpus c JOIN label_index li ON c.label = li.label"""
