"""DuckDB statements that state the word-statistics results independently of Spark.

They run over the same tables registered as views under their names and serve as the
test oracle for :mod:`lexiroute.plans.corpus_jobs`.
"""

from lexiroute.functions.letters import EMPTY_TOKEN_PATTERN, LETTERS

# Distinct corpus lines joined to their files, and their tokens with 1-based positions.
CORPUS_TOKENS_CTE = f"""
lines AS (
  SELECT DISTINCT l.file_id, l.line_no, l.text, f.path, f.collection, f.year
  FROM exam_lines l JOIN exam_files f ON l.file_id = f.file_id
), split AS (
  SELECT file_id, line_no, collection, year, regexp_extract_all(text, '[{LETTERS}]+') AS ws FROM lines
), tokens AS (
  SELECT file_id, line_no, collection, year,
         unnest(range(1, len(ws) + 1)) AS pos, lower(unnest(ws)) AS word
  FROM split
), stop AS (
  SELECT DISTINCT word FROM stopwords WHERE word IS NOT NULL
), nonstop AS (
  SELECT * FROM tokens WHERE word NOT IN (SELECT word FROM stop)
), counts AS (
  SELECT collection, word, count(*) AS count FROM tokens GROUP BY ALL
)
"""

READ_CORPUS_LINES_SQL = f"""WITH {CORPUS_TOKENS_CTE}
SELECT file_id, path, collection, year, line_no, text FROM lines"""

TOKENIZE_SQL = f"""WITH {CORPUS_TOKENS_CTE}
SELECT file_id, collection, line_no, CAST(pos AS INT) AS pos, word FROM tokens"""

REMOVE_STOPWORDS_SQL = f"""WITH {CORPUS_TOKENS_CTE}
SELECT file_id, collection, line_no, CAST(pos AS INT) AS pos, word FROM nonstop"""

WORD_COUNTS_SQL = f"""WITH {CORPUS_TOKENS_CTE}
SELECT collection, word, count FROM counts"""

WORD_COUNTS_BY_YEAR_SQL = f"""WITH {CORPUS_TOKENS_CTE}
SELECT collection, year, word, count(*) AS count FROM tokens GROUP BY ALL"""

TOTAL_WORDS_SQL = f"""WITH {CORPUS_TOKENS_CTE}
SELECT c.collection, CAST(coalesce(sum(t.count), 0) AS BIGINT) AS n_total
FROM (SELECT DISTINCT collection FROM exam_files) c LEFT JOIN counts t USING (collection)
GROUP BY c.collection"""

VOCABULARY_SIZE_SQL = f"""WITH {CORPUS_TOKENS_CTE}
, flags AS (
  SELECT collection,
         max(CASE WHEN regexp_matches(text, '{EMPTY_TOKEN_PATTERN}')
             THEN 1 ELSE 0 END) AS e
  FROM lines GROUP BY collection
)
SELECT f.collection, CAST(count(c.word) AS BIGINT) AS n_distinct,
       CAST(count(c.word) + max(f.e) AS BIGINT) AS n_distinct_with_empty
FROM flags f LEFT JOIN counts c USING (collection) GROUP BY f.collection"""

RANK_WORDS_SQL = f"""WITH {CORPUS_TOKENS_CTE}
SELECT collection, word, count,
       CAST(row_number() OVER (PARTITION BY collection ORDER BY count DESC, word) AS INT) AS rank
FROM counts"""

TOP_WORDS_SQL = f"""WITH {CORPUS_TOKENS_CTE}
, c2 AS (SELECT collection, word, count(*) AS count FROM nonstop GROUP BY ALL)
SELECT * FROM (
  SELECT collection, CAST(row_number() OVER (PARTITION BY collection ORDER BY count DESC, word) AS INT) AS rank,
         word, count FROM c2) WHERE rank <= 10"""

DOCUMENT_FREQUENCY_SQL = f"""WITH {CORPUS_TOKENS_CTE}
, nf AS (SELECT collection, count(*) AS n_files_total FROM exam_files GROUP BY collection)
SELECT t.collection, t.word, count(DISTINCT t.file_id) AS n_files, any_value(nf.n_files_total) AS n_files_total,
       count(DISTINCT t.file_id) / any_value(nf.n_files_total) AS share
FROM tokens t JOIN nf USING (collection) GROUP BY t.collection, t.word"""

STOPWORD_SHARE_SQL = f"""WITH {CORPUS_TOKENS_CTE}
SELECT collection, count(*) AS n_tokens,
       count(*) FILTER (WHERE word IN (SELECT word FROM stop)) AS n_stop_tokens,
       (count(*) FILTER (WHERE word IN (SELECT word FROM stop))) / count(*) AS share
FROM tokens GROUP BY collection"""

TOP_WORDS_PER_FILE_SQL = f"""WITH {CORPUS_TOKENS_CTE}
, c2 AS (SELECT file_id, word, count(*) AS count FROM nonstop GROUP BY ALL)
SELECT * FROM (
  SELECT file_id, CAST(row_number() OVER (PARTITION BY file_id ORDER BY count DESC, word) AS INT) AS rank,
         word, count FROM c2) WHERE rank <= 3"""

TFIDF_TOP_TERMS_SQL = f"""WITH {CORPUS_TOKENS_CTE}
, tf AS (SELECT file_id, collection, word, count(*) AS tf FROM nonstop GROUP BY ALL)
, df AS (SELECT collection, word, count(*) AS df FROM tf GROUP BY ALL)
, n AS (SELECT collection, count(*) AS n FROM exam_files GROUP BY collection)
, s AS (SELECT tf.file_id, tf.collection, tf.word, tf.tf, tf.tf * ln(n.n / df.df) AS tfidf
        FROM tf JOIN df USING (collection, word) JOIN n USING (collection))
SELECT * FROM (
  SELECT file_id, collection,
         CAST(row_number() OVER (PARTITION BY file_id ORDER BY round(tfidf, 9) DESC, tf DESC, word) AS INT) AS rank,
         word, tf, tfidf FROM s) WHERE rank <= 5"""

VOCABULARY_GROWTH_BY_YEAR_SQL = f"""WITH {CORPUS_TOKENS_CTE}
, first AS (SELECT collection, word, min(year) AS year FROM tokens GROUP BY ALL)
, newc AS (SELECT collection, year, count(*) AS new_words FROM first GROUP BY ALL)
, years AS (SELECT DISTINCT collection, year FROM exam_files)
SELECT y.collection, y.year, CAST(coalesce(n.new_words, 0) AS BIGINT) AS new_words,
       CAST(sum(coalesce(n.new_words, 0)) OVER (PARTITION BY y.collection ORDER BY y.year) AS BIGINT) AS cumulative_words
FROM years y LEFT JOIN newc n USING (collection, year)"""

COLLECTION_VOCABULARY_DIFFERENCE_SQL = f"""WITH {CORPUS_TOKENS_CTE}
SELECT word, max(collection) AS only_in, max(count) AS count
FROM counts WHERE collection IN ('cf', 'cp') GROUP BY word HAVING count(*) = 1"""

REPEATED_LINES_ACROSS_FILES_SQL = r"""WITH d AS (SELECT DISTINCT file_id, line_no, text FROM exam_lines),
k AS (SELECT file_id, regexp_replace(text, '^[\s\x{FEFF}]+|[\s\x{FEFF}]+$', '', 'g') AS line_text FROM d)
SELECT line_text, count(DISTINCT file_id) AS n_files, count(*) AS n_lines
FROM k WHERE line_text <> '' GROUP BY line_text HAVING count(DISTINCT file_id) >= 2"""

READ_STOPWORDS_SQL = "SELECT DISTINCT word FROM stopwords WHERE word IS NOT NULL"

READ_CORPUS_DOCUMENTS_SQL = """WITH d AS (SELECT DISTINCT file_id, line_no, text FROM exam_lines)
SELECT f.file_id, f.path, f.collection, f.year, CAST(count(d.line_no) AS BIGINT) AS n_lines,
       coalesce(string_agg(d.text, chr(10) ORDER BY d.line_no), '') AS text
FROM exam_files f LEFT JOIN d ON d.file_id = f.file_id
GROUP BY f.file_id, f.path, f.collection, f.year"""

BIGRAM_COUNTS_SQL = f"""WITH {CORPUS_TOKENS_CTE}
SELECT a.collection, a.word AS first, b.word AS second, count(*) AS count
FROM tokens a JOIN tokens b ON a.file_id = b.file_id AND a.line_no = b.line_no AND b.pos = a.pos + 1
GROUP BY ALL"""

CORPUS_WORD_REPORT_SQL = f"""WITH {CORPUS_TOKENS_CTE}
, f AS (SELECT c.*, c.word IN (SELECT word FROM stop) AS is_stopword FROM counts c)
, t AS (SELECT collection, word,
               row_number() OVER (PARTITION BY collection ORDER BY count DESC, word) AS top_rank
        FROM f WHERE NOT is_stopword)
SELECT f.collection, f.word, f.count,
       CAST(row_number() OVER (PARTITION BY f.collection ORDER BY f.count DESC, f.word) AS INT) AS rank,
       f.is_stopword, CAST(CASE WHEN t.top_rank <= 10 THEN t.top_rank END AS INT) AS top_rank
FROM f LEFT JOIN t ON t.collection = f.collection AND t.word = f.word"""

COLLECTION_KEYWORDS_SQL = f"""WITH {CORPUS_TOKENS_CTE}
, w AS (SELECT word, CAST(count(*) FILTER (collection = 'cf') AS BIGINT) AS a, CAST(count(*) FILTER (collection = 'cp') AS BIGINT) AS b
        FROM tokens WHERE collection IN ('cf', 'cp') GROUP BY word)
, t AS (SELECT sum(a) AS c, sum(b) AS d FROM w)
SELECT word, a AS count_cf, b AS count_cp,
       2 * (CASE WHEN a > 0 THEN a * ln(a / (c * (a + b) / (c + d))) ELSE 0 END
            + CASE WHEN b > 0 THEN b * ln(b / (d * (a + b) / (c + d))) ELSE 0 END) AS log_likelihood,
       CASE WHEN a * d > b * c THEN 'cf' WHEN a * d < b * c THEN 'cp' END AS keyword_of FROM w, t"""

_SPACE = r"\t\n\x0B\f\r\x{85}\p{Z}"
EXAM_QUESTION_BANK_SQL = f"""WITH {CORPUS_TOKENS_CTE}
, s AS (SELECT *, regexp_replace(text, '^[{_SPACE}\\x{{FEFF}}]+|[{_SPACE}\\x{{FEFF}}]+$', '', 'g') AS t FROM lines)
, k AS (SELECT *, regexp_extract(t, '^([0-9]+)°[{_SPACE}]', 1) AS number FROM s)
, q AS (SELECT *, t <> '' AND (t LIKE '%?' OR number <> '') AS question, t <> '' AND NOT (t LIKE '%?' OR number <> '') AS in_case FROM k)
, r AS (SELECT *, count(*) FILTER (NOT in_case) OVER (PARTITION BY file_id ORDER BY line_no) AS run FROM q)
, n AS (SELECT *, max(CASE WHEN in_case THEN run END) OVER (PARTITION BY file_id ORDER BY line_no) AS nearest FROM r)
, c AS (SELECT file_id, run, string_agg(t, chr(10) ORDER BY line_no) AS case_text FROM r WHERE in_case GROUP BY ALL)
SELECT n.file_id, n.collection, n.year, n.line_no, nullif(n.number, '') AS number,
       regexp_replace(CASE WHEN n.number <> '' THEN substr(n.t, length(n.number) + 2) ELSE n.t END,
                      '^[{_SPACE}\\x{{FEFF}}]+|[{_SPACE}\\x{{FEFF}}]+$', '', 'g') AS question, c.case_text
FROM n LEFT JOIN c ON c.file_id = n.file_id AND c.run = n.nearest WHERE n.question"""
