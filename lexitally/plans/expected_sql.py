"""Independent statements of what the queries return, as DuckDB SQL.

Each constant is a complete query over the tables registered as views under
their own names (``documents``, ``corpus_files``, ``text_lines``, ...). The
test suite runs them in DuckDB and compares the rows with the Spark queries.
DuckDB's ``TRY_CAST`` also accepts forms such as ``1E5`` or ``0x1F``, so the
integer rules add a digits-only guard.
"""

from __future__ import annotations

# Documents split into lines, tokens and weighted tokens.
DOCUMENT_TOKENS_CTE = r"""
WITH split_docs AS (
  SELECT doc_id, lang,
         regexp_split_to_array(regexp_replace(text, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') AS ls
  FROM documents WHERE text IS NOT NULL AND text <> ''),
lines AS (
  SELECT doc_id, lang, (generate_subscripts(ls, 1) - 1)::BIGINT AS line_no, unnest(ls) AS line
  FROM split_docs),
split_lines AS (
  SELECT doc_id, lang, line_no,
         regexp_split_to_array(regexp_extract(line, '(?s)^.*[a-zA-Z0-9]'), '[^a-zA-Z0-9]') AS ts
  FROM lines WHERE line = '' OR regexp_matches(line, '[a-zA-Z0-9]')),
tokens AS (
  SELECT doc_id, lang, line_no, (generate_subscripts(ts, 1) - 1)::BIGINT AS pos, unnest(ts) AS token
  FROM split_lines),
weights AS (
  SELECT doc_id, line_no, pos, lower(token) AS word,
         ((('0x' || substr(md5(concat_ws(':', 895, doc_id, line_no, pos)), 1, 15))::BIGINT
           - 576460752303423488) % 10)::BIGINT AS weight
  FROM tokens),
wc AS (SELECT lower(token) AS word, count(*)::BIGINT AS cnt FROM tokens GROUP BY 1),
uc AS (SELECT upper(token) AS word, count(*)::BIGINT AS cnt FROM tokens GROUP BY 1),
rc AS (SELECT word, (sum(cnt) OVER (ORDER BY word))::BIGINT AS running_cnt FROM uc),
rc_ints AS (
  SELECT TRY_CAST(word AS INT)::BIGINT AS num FROM rc WHERE regexp_full_match(word, '[0-9]+')
  UNION ALL SELECT running_cnt FROM rc)
"""

# The corpus as a line reader sees it: visible files, one row per line_id.
CORPUS_TOKENS_CTE = r"""
WITH vis AS (
  SELECT file_id, path, collection FROM corpus_files WHERE NOT regexp_matches(path, '(^|/)[_.]')),
lines AS (
  SELECT DISTINCT ON (t.line_id) t.line_id, t.file_id, v.path, v.collection, t.line_no,
         CASE WHEN starts_with(t.line, chr(65279)) THEN substr(t.line, 2) ELSE t.line END AS line
  FROM text_lines t JOIN vis v USING (file_id) WHERE t.line IS NOT NULL),
split_lines AS (
  SELECT line_id, file_id, collection, line_no,
         regexp_split_to_array(regexp_extract(line, '(?s)^.*[a-zA-Z0-9]'), '[^a-zA-Z0-9]') AS ts
  FROM lines WHERE line = '' OR regexp_matches(line, '[a-zA-Z0-9]')),
tokens AS (
  SELECT line_id, file_id, collection, line_no, (generate_subscripts(ts, 1) - 1)::BIGINT AS pos,
         unnest(ts) AS token
  FROM split_lines),
wc AS (SELECT lower(token) AS word, count(*)::BIGINT AS cnt FROM tokens GROUP BY 1),
uc AS (SELECT upper(token) AS word, count(*)::BIGINT AS cnt FROM tokens GROUP BY 1),
ints AS (
  SELECT line_id, pos, TRY_CAST(token AS INT)::BIGINT AS num FROM tokens
  WHERE regexp_full_match(token, '[0-9]+') AND TRY_CAST(token AS INT) IS NOT NULL),
weights AS (
  SELECT lower(token) AS word,
         ((('0x' || substr(md5(concat_ws(':', 895, file_id, line_no, pos)), 1, 15))::BIGINT
           - 576460752303423488) % 10)::BIGINT AS weight
  FROM tokens)
"""

# Stored key/value lines of successful runs in visible part files.
PAIR_RECORDS_CTE = r"""
WITH usable AS (
  SELECT p.pair_id, p.run_id, p.part_file, p.line_no, p.record, r.job_name, r.output_path, r.submitted_at
  FROM pair_files p JOIN job_runs r USING (run_id)
  WHERE r.state = 'SUCCEEDED' AND NOT regexp_matches(p.part_file, '(^|/)[_.]')),
parsed AS (
  SELECT *, CASE WHEN strpos(record, chr(9)) > 0 THEN substr(record, 1, strpos(record, chr(9)) - 1)
                 ELSE record END AS key,
            CASE WHEN strpos(record, chr(9)) > 0 THEN substr(record, strpos(record, chr(9)) + 1)
                 ELSE '' END AS value,
            strpos(record, chr(9)) > 0 AS has_tab
  FROM usable),
valid AS (
  SELECT *, TRY_CAST(value AS BIGINT) AS cnt FROM parsed
  WHERE has_tab AND regexp_full_match(value, '[0-9]+') AND TRY_CAST(value AS BIGINT) IS NOT NULL)
"""

SPLIT_DOCUMENT_LINES = DOCUMENT_TOKENS_CTE + "SELECT doc_id, line_no, line FROM lines"
DOCUMENT_TOKENS = DOCUMENT_TOKENS_CTE + "SELECT doc_id, line_no, pos, token FROM tokens"
DOCUMENT_LOWERCASE_TOKENS = DOCUMENT_TOKENS_CTE + "SELECT doc_id, line_no, pos, lower(token) AS word FROM tokens"
DOCUMENT_UPPERCASE_TOKENS = DOCUMENT_TOKENS_CTE + "SELECT doc_id, line_no, pos, upper(token) AS word FROM tokens"
DOCUMENT_WEIGHTED_TOKENS = DOCUMENT_TOKENS_CTE + "SELECT * FROM weights"
DOCUMENT_WORD_COUNTS = DOCUMENT_TOKENS_CTE + "SELECT * FROM wc"
DOCUMENT_HISTOGRAM = DOCUMENT_TOKENS_CTE + "SELECT cnt AS freq, count(*)::BIGINT AS n_words FROM wc GROUP BY 1"
DOCUMENT_WEIGHT_SUMS = (
    DOCUMENT_TOKENS_CTE + "SELECT word, sum(weight)::BIGINT AS weight_sum FROM weights GROUP BY 1"
)
DOCUMENT_UPPER_RUNNING_COUNTS = DOCUMENT_TOKENS_CTE + "SELECT * FROM rc"
DOCUMENT_INTEGER_RUNNING_HISTOGRAM = DOCUMENT_TOKENS_CTE + """
SELECT num, (sum(count(*)) OVER (ORDER BY num))::BIGINT AS running_n
FROM rc_ints WHERE num IS NOT NULL GROUP BY num"""
DOCUMENT_TOKEN_STATS = DOCUMENT_TOKENS_CTE + """
SELECT (SELECT count(*) FROM lines)::BIGINT AS n_lines,
       (SELECT count(*) FROM tokens)::BIGINT AS n_tokens,
       (SELECT count(*) FROM tokens WHERE token = '')::BIGINT AS n_empty_tokens,
       (SELECT count(*) FROM wc)::BIGINT AS n_words,
       (SELECT count(DISTINCT cnt) FROM wc)::BIGINT AS n_freqs"""
DOCUMENT_WORD_COUNTS_BY_LANG = (
    DOCUMENT_TOKENS_CTE + "SELECT lang, lower(token) AS word, count(*)::BIGINT AS cnt FROM tokens GROUP BY 1, 2"
)
DOCUMENT_HISTOGRAM_BY_LANG = DOCUMENT_TOKENS_CTE + """
SELECT lang, cnt AS freq, count(*)::BIGINT AS n_words
FROM (SELECT lang, lower(token) AS word, count(*) AS cnt FROM tokens GROUP BY 1, 2) GROUP BY 1, 2"""

CORPUS_LINES = CORPUS_TOKENS_CTE + "SELECT line_id, file_id, path, line_no, line FROM lines"
CORPUS_TOKENS = CORPUS_TOKENS_CTE + "SELECT line_id, file_id, line_no, pos, token FROM tokens"
CORPUS_WORD_COUNTS = CORPUS_TOKENS_CTE + "SELECT * FROM wc"
CORPUS_UPPER_WORD_COUNTS = CORPUS_TOKENS_CTE + "SELECT * FROM uc"
CORPUS_HISTOGRAM = CORPUS_TOKENS_CTE + "SELECT cnt AS freq, count(*)::BIGINT AS n_words FROM wc GROUP BY 1"
CORPUS_UPPER_HISTOGRAM = CORPUS_TOKENS_CTE + "SELECT cnt AS freq, count(*)::BIGINT AS n_words FROM uc GROUP BY 1"
CORPUS_UPPER_RUNNING_COUNTS = (
    CORPUS_TOKENS_CTE + "SELECT word, (sum(cnt) OVER (ORDER BY word))::BIGINT AS running_cnt FROM uc"
)
CORPUS_WEIGHT_SUMS = CORPUS_TOKENS_CTE + "SELECT word, sum(weight)::BIGINT AS weight_sum FROM weights GROUP BY 1"
CORPUS_WEIGHT_RUNNING_SUMS = CORPUS_TOKENS_CTE + """
SELECT word, (sum(weight_sum) OVER (ORDER BY word))::BIGINT AS running_weight
FROM (SELECT word, sum(weight) AS weight_sum FROM weights GROUP BY 1)"""
CORPUS_WORDS_BY_FREQUENCY = CORPUS_TOKENS_CTE + "SELECT cnt AS freq, word FROM wc"
CORPUS_WORD_COUNTS_PER_FILE = (
    CORPUS_TOKENS_CTE + "SELECT file_id, lower(token) AS word, count(*)::BIGINT AS cnt FROM tokens GROUP BY 1, 2"
)
CORPUS_WORD_COUNTS_PER_COLLECTION = (
    CORPUS_TOKENS_CTE
    + "SELECT collection, lower(token) AS word, count(*)::BIGINT AS cnt FROM tokens GROUP BY 1, 2"
)
CORPUS_HISTOGRAM_PER_COLLECTION = CORPUS_TOKENS_CTE + """
SELECT collection, cnt AS freq, count(*)::BIGINT AS n_words
FROM (SELECT collection, lower(token) AS word, count(*) AS cnt FROM tokens GROUP BY 1, 2) GROUP BY 1, 2"""
CORPUS_CUMULATIVE_HISTOGRAM = CORPUS_TOKENS_CTE + """
SELECT freq, n_words, (sum(n_words) OVER (ORDER BY freq))::BIGINT AS cum_words
FROM (SELECT cnt AS freq, count(*)::BIGINT AS n_words FROM wc GROUP BY 1)"""
CORPUS_CASE_VARIANTS = CORPUS_TOKENS_CTE + """
SELECT lower(token) AS word, count(*)::BIGINT AS n_tokens, count(DISTINCT token)::BIGINT AS n_variants
FROM tokens GROUP BY 1"""
CORPUS_TOKENS_PER_LINE = CORPUS_TOKENS_CTE + """
SELECT k, count(*)::BIGINT AS n_lines FROM (
  SELECT l.line_id, count(t.token)::BIGINT AS k
  FROM lines l LEFT JOIN tokens t USING (line_id) GROUP BY 1) GROUP BY 1"""
CORPUS_FILE_TOKEN_STATS = CORPUS_TOKENS_CTE + """
SELECT l.file_id, l.n_lines, coalesce(t.n_tokens, 0)::BIGINT AS n_tokens,
       coalesce(t.n_empty_tokens, 0)::BIGINT AS n_empty_tokens, coalesce(t.n_words, 0)::BIGINT AS n_words
FROM (SELECT file_id, count(*)::BIGINT AS n_lines FROM lines GROUP BY 1) l
LEFT JOIN (SELECT file_id, count(*) AS n_tokens, count(*) FILTER (WHERE token = '') AS n_empty_tokens,
                  count(DISTINCT lower(token)) AS n_words FROM tokens GROUP BY 1) t USING (file_id)"""
CORPUS_INTEGER_TOKENS = CORPUS_TOKENS_CTE + "SELECT line_id, pos, num FROM ints"
CORPUS_INTEGER_COUNTS = CORPUS_TOKENS_CTE + "SELECT num, count(*)::BIGINT AS n FROM ints GROUP BY 1"
CORPUS_INTEGER_RUNNING_COUNT = CORPUS_TOKENS_CTE + """
SELECT num, (sum(count(*)) OVER (ORDER BY num))::BIGINT AS running_n FROM ints GROUP BY num"""
CORPUS_INTEGER_RUNNING_HISTOGRAM = CORPUS_TOKENS_CTE + """,
rc AS (SELECT word, (sum(cnt) OVER (ORDER BY word))::BIGINT AS running_cnt FROM uc),
rc_ints AS (
  SELECT TRY_CAST(word AS INT)::BIGINT AS num FROM rc WHERE regexp_full_match(word, '[0-9]+')
  UNION ALL SELECT running_cnt FROM rc)
SELECT num, (sum(count(*)) OVER (ORDER BY num))::BIGINT AS running_n
FROM rc_ints WHERE num IS NOT NULL GROUP BY num"""
CORPUS_TOP_WORDS = CORPUS_TOKENS_CTE + """
SELECT row_number() OVER (ORDER BY cnt DESC, word)::BIGINT AS rank, word, cnt
FROM wc ORDER BY cnt DESC, word LIMIT 100"""
CORPUS_COLLECTION_TOP_WORDS = CORPUS_TOKENS_CTE + """
SELECT collection, rank, word, cnt FROM (
  SELECT collection, word, cnt,
         row_number() OVER (PARTITION BY collection ORDER BY cnt DESC, word)::BIGINT AS rank
  FROM (SELECT collection, lower(token) AS word, count(*)::BIGINT AS cnt FROM tokens GROUP BY 1, 2))
WHERE rank <= 10"""
CORPUS_COVERAGE_CURVE = CORPUS_TOKENS_CTE + """
SELECT rank, word, cnt, cum_cnt, cum_cnt / (SELECT sum(cnt) FROM wc) AS cum_share FROM (
  SELECT row_number() OVER (ORDER BY cnt DESC, word)::BIGINT AS rank, word, cnt,
         (sum(cnt) OVER (ORDER BY cnt DESC, word ROWS UNBOUNDED PRECEDING))::BIGINT AS cum_cnt
  FROM wc)"""
CORPUS_INPUT_FILES = r"""
SELECT f.file_id, f.path, f.collection, coalesce(n.n_lines, 0)::BIGINT AS n_lines,
       coalesce(n.n_null_lines, 0)::BIGINT AS n_null_lines
FROM corpus_files f
LEFT JOIN (SELECT file_id, count(*) AS n_lines, count(*) FILTER (WHERE line IS NULL) AS n_null_lines
           FROM (SELECT DISTINCT ON (line_id) line_id, file_id, line FROM text_lines) GROUP BY 1) n
  USING (file_id)
WHERE NOT regexp_matches(f.path, '(^|/)[_.]')"""
CORPUS_UNREADABLE_LINES = r"""
SELECT DISTINCT t.line_id, t.file_id, f.path, t.line_no, t.byte_offset
FROM text_lines t JOIN corpus_files f USING (file_id)
WHERE t.line IS NULL AND NOT regexp_matches(f.path, '(^|/)[_.]')"""

PAIR_RECORDS = PAIR_RECORDS_CTE + "SELECT pair_id, run_id, part_file, line_no, key, value FROM parsed"
BAD_PAIR_RECORDS = PAIR_RECORDS_CTE + """
SELECT pair_id, run_id, part_file, line_no, record,
       CASE WHEN has_tab THEN 'bad_value' ELSE 'no_tab' END AS reason
FROM parsed WHERE pair_id NOT IN (SELECT pair_id FROM valid)"""
SAVED_COUNT_HISTOGRAMS = PAIR_RECORDS_CTE + """
SELECT run_id, cnt AS freq, count(*)::BIGINT AS n_words FROM (
  SELECT run_id, key, sum(cnt)::BIGINT AS cnt FROM valid WHERE job_name = 'wordfreq' GROUP BY 1, 2)
GROUP BY 1, 2"""
MERGED_PAIR_OUTPUTS = PAIR_RECORDS_CTE + """,
latest AS (
  SELECT output_path, arg_max(run_id, (submitted_at, run_id)) AS run_id FROM job_runs
  WHERE state = 'SUCCEEDED' AND job_name = 'wordfreq' GROUP BY 1)
SELECT key, sum(cnt)::BIGINT AS total, count(DISTINCT output_path)::BIGINT AS n_outputs
FROM valid WHERE run_id IN (SELECT run_id FROM latest) GROUP BY 1"""
PAIR_FILE_INTEGER_RUNNING_HISTOGRAM = PAIR_RECORDS_CTE + """,
split_records AS (
  SELECT run_id, regexp_split_to_array(regexp_extract(record, '(?s)^.*[a-zA-Z0-9]'), '[^a-zA-Z0-9]') AS ts
  FROM usable WHERE job_name = 'upper-chain' AND (record = '' OR regexp_matches(record, '[a-zA-Z0-9]'))),
toks AS (SELECT run_id, unnest(ts) AS token FROM split_records),
nums AS (SELECT run_id, TRY_CAST(token AS INT)::BIGINT AS num FROM toks
         WHERE regexp_full_match(token, '[0-9]+') AND TRY_CAST(token AS INT) IS NOT NULL)
SELECT run_id, num, (sum(count(*)) OVER (PARTITION BY run_id ORDER BY num))::BIGINT AS running_n
FROM nums GROUP BY run_id, num"""
LATEST_SUCCESSFUL_RUNS = r"""
SELECT output_path, arg_max(run_id, (submitted_at, run_id)) FILTER (WHERE state = 'SUCCEEDED') AS run_id,
       arg_max(job_name, (submitted_at, run_id)) FILTER (WHERE state = 'SUCCEEDED') AS job_name,
       max(submitted_at) FILTER (WHERE state = 'SUCCEEDED') AS submitted_at,
       arg_max(finished_at, (submitted_at, run_id)) FILTER (WHERE state = 'SUCCEEDED') AS finished_at,
       count(*)::BIGINT AS n_attempts
FROM job_runs GROUP BY 1 HAVING count(*) FILTER (WHERE state = 'SUCCEEDED') > 0"""
RUNS_TO_RESTART = r"""
SELECT output_path, job_name, input_path, last_run_id, last_state, n_failed FROM (
  SELECT output_path, arg_max(job_name, (submitted_at, run_id)) AS job_name,
         arg_max(input_path, (submitted_at, run_id)) AS input_path,
         arg_max(run_id, (submitted_at, run_id)) AS last_run_id,
         arg_max(state, (submitted_at, run_id)) AS last_state,
         count(*) FILTER (WHERE state IN ('FAILED', 'KILLED'))::BIGINT AS n_failed
  FROM job_runs GROUP BY 1)
WHERE last_state IN ('FAILED', 'KILLED')"""

CONVERSATION_WORD_COUNTS_BY_ROLE = r"""
WITH split_docs AS (
  SELECT role, regexp_split_to_array(regexp_replace(text, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') AS ls
  FROM conversations WHERE text IS NOT NULL AND text <> ''),
lines AS (SELECT role, unnest(ls) AS line FROM split_docs),
split_lines AS (
  SELECT role, regexp_split_to_array(regexp_extract(line, '(?s)^.*[a-zA-Z0-9]'), '[^a-zA-Z0-9]') AS ts
  FROM lines WHERE line = '' OR regexp_matches(line, '[a-zA-Z0-9]')),
tokens AS (SELECT role, unnest(ts) AS token FROM split_lines)
SELECT role, lower(token) AS word, count(*)::BIGINT AS cnt FROM tokens GROUP BY 1, 2"""
PAGE_WORD_COUNTS = r"""
WITH split_docs AS (
  SELECT regexp_split_to_array(regexp_replace(html, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') AS ls
  FROM pages WHERE html IS NOT NULL AND html <> ''),
lines AS (SELECT unnest(ls) AS line FROM split_docs),
split_lines AS (
  SELECT regexp_split_to_array(regexp_extract(line, '(?s)^.*[a-zA-Z0-9]'), '[^a-zA-Z0-9]') AS ts
  FROM lines WHERE line = '' OR regexp_matches(line, '[a-zA-Z0-9]')),
tokens AS (SELECT unnest(ts) AS token FROM split_lines)
SELECT lower(token) AS word, count(*)::BIGINT AS cnt FROM tokens GROUP BY 1"""
CORPUS_COLLECTION_EXCLUSIVE_WORDS = CORPUS_TOKENS_CTE + """,
pc AS (SELECT collection, lower(token) AS word, count(*) AS cnt FROM tokens GROUP BY 1, 2),
spread AS (SELECT word, count(*) AS n_collections FROM pc GROUP BY 1)
SELECT collection, count(*) FILTER (WHERE n_collections = 1)::BIGINT AS n_exclusive_words,
       coalesce(sum(cnt) FILTER (WHERE n_collections = 1), 0)::BIGINT AS n_exclusive_tokens,
       count(*)::BIGINT AS n_words
FROM pc JOIN spread USING (word) GROUP BY 1"""

# What each job of the run log gives over the files below its own input folder.
JOB_RESULTS_CTE = CORPUS_TOKENS_CTE + """,
input_words AS (
  SELECT input_path, lower(token) AS word, count(*)::BIGINT AS cnt
  FROM tokens JOIN vis USING (file_id) JOIN (SELECT DISTINCT input_path FROM job_runs) ON starts_with(path, input_path || '/')
  GROUP BY 1, 2),
input_running AS (
  SELECT input_path, upper(word) AS word,
         (sum(cnt) OVER (PARTITION BY input_path ORDER BY upper(word)))::BIGINT AS running_cnt
  FROM input_words),
input_ints AS (
  SELECT input_path, TRY_CAST(word AS INT)::BIGINT AS num FROM input_running WHERE regexp_full_match(word, '[0-9]+')
  UNION ALL SELECT input_path, running_cnt FROM input_running),
results AS (
  SELECT 'wordfreq' AS job_name, input_path, word AS key, cnt AS value FROM input_words
  UNION ALL SELECT 'upper-chain', input_path, word, running_cnt FROM input_running
  UNION ALL SELECT 'wordfreq-hist', input_path, cnt::VARCHAR, count(*)::BIGINT FROM input_words GROUP BY input_path, cnt
  UNION ALL SELECT 'upper-chain-hist', input_path, num::VARCHAR,
                   (sum(count(*)) OVER (PARTITION BY input_path ORDER BY num))::BIGINT
            FROM input_ints WHERE num IS NOT NULL GROUP BY input_path, num)
"""
REBUILT_JOB_OUTPUTS = JOB_RESULTS_CTE + """
SELECT output_path, key, value FROM results JOIN (
  SELECT output_path, arg_max(job_name, (submitted_at, run_id)) AS job_name,
         arg_max(input_path, (submitted_at, run_id)) AS input_path
  FROM job_runs GROUP BY 1) USING (job_name, input_path)"""
AUDITED_JOB_OUTPUTS = JOB_RESULTS_CTE + PAIR_RECORDS_CTE.replace("WITH", ",", 1) + """,
runs AS (
  SELECT output_path, arg_max(run_id, (submitted_at, run_id)) AS run_id, arg_max(job_name, (submitted_at, run_id)) AS job_name,
         arg_max(input_path, (submitted_at, run_id)) AS input_path
  FROM job_runs WHERE state = 'SUCCEEDED' GROUP BY 1),
stored AS (SELECT run_id, key, min(cnt) AS least, max(cnt) AS most FROM valid GROUP BY 1, 2),
fresh AS (SELECT run_id, key, value FROM runs JOIN results USING (job_name, input_path)),
compared AS (SELECT run_id, key, least, most, value FROM stored FULL JOIN fresh USING (run_id, key)),
counted AS (
  SELECT run_id, count(*) FILTER (WHERE least = value AND most = value) AS n_equal,
         count(*) FILTER (WHERE least <> value OR most <> value) AS n_wrong,
         count(*) FILTER (WHERE least IS NULL) AS n_missing, count(*) FILTER (WHERE value IS NULL) AS n_extra
  FROM compared GROUP BY 1),
bad AS (SELECT run_id, count(*) AS n_invalid FROM parsed WHERE pair_id NOT IN (SELECT pair_id FROM valid) GROUP BY 1)
SELECT output_path, run_id, job_name, coalesce(n_equal, 0)::BIGINT AS n_equal, coalesce(n_wrong, 0)::BIGINT AS n_wrong,
       coalesce(n_missing, 0)::BIGINT AS n_missing, coalesce(n_extra, 0)::BIGINT AS n_extra,
       coalesce(n_invalid, 0)::BIGINT AS n_invalid
FROM runs LEFT JOIN counted USING (run_id) LEFT JOIN bad USING (run_id)"""
