"""DuckDB statements stating the itemset results; the test oracle for mining jobs.

Every frequent set consists of frequent single words, so the oracle enumerates the sets
of frequent singles of each group and counts the baskets containing each one.
"""

from lexiroute.plans.corpus_sql import CORPUS_TOKENS_CTE


def _mining_cte(group: str, support: float) -> str:
    return f"""{CORPUS_TOKENS_CTE}
, b AS (
  SELECT f.file_id, f.collection, f.year,
         coalesce((SELECT list_sort(list(DISTINCT t.word)) FROM nonstop t WHERE t.file_id = f.file_id), []) AS items
  FROM exam_files f
), n AS (SELECT {group}, count(*) AS n FROM b GROUP BY ALL)
, f1 AS (
  SELECT {group}, w AS word FROM (SELECT {group}, unnest(items) AS w FROM b) w_ GROUP BY ALL
  HAVING count(*) >= ceil(CAST({support} AS DOUBLE) * any_value((SELECT n.n FROM n WHERE {' AND '.join(f'n.{c} = w_.{c}' for c in group.split(', '))})))
), sets AS (
  SELECT {group}, [word] AS items FROM f1
  UNION ALL
  SELECT s.{', s.'.join(group.split(', '))}, list_append(s.items, f1.word) FROM sets s JOIN f1
    ON {' AND '.join(f's.{c} = f1.{c}' for c in group.split(', '))} AND f1.word > s.items[-1]
), freq AS (
  SELECT s.{', s.'.join(group.split(', '))}, s.items, count(*) AS freq FROM sets s JOIN b
    ON {' AND '.join(f's.{c} = b.{c}' for c in group.split(', '))} AND list_has_all(b.items, s.items)
  GROUP BY ALL
), fi AS (
  SELECT freq.* FROM freq JOIN n USING ({group}) WHERE freq >= ceil(CAST({support} AS DOUBLE) * n.n)
)
"""


BASKETS_SQL = f"""WITH {_mining_cte('collection', 0.9)}
SELECT file_id, collection, items FROM b"""

FREQUENT_ITEMSETS_SQL = f"""WITH RECURSIVE {_mining_cte('collection', 0.9)}
SELECT collection, items, freq FROM fi"""

TOP_ITEMSETS_SQL = f"""WITH RECURSIVE {_mining_cte('collection', 0.9)}
SELECT * FROM (SELECT collection,
  CAST(row_number() OVER (PARTITION BY collection ORDER BY freq DESC, len(items), items) AS INT) AS rank,
  items, freq FROM fi) WHERE rank <= 20"""

CORPUS_ITEMSET_REPORT_SQL = TOP_ITEMSETS_SQL

MAXIMAL_FREQUENT_ITEMSETS_SQL = f"""WITH RECURSIVE {_mining_cte('collection', 0.9)}
SELECT a.collection, a.items, a.freq FROM fi a
WHERE NOT EXISTS (SELECT 1 FROM fi c WHERE c.collection = a.collection AND len(c.items) > len(a.items)
                  AND list_has_all(c.items, a.items))"""

ASSOCIATION_RULES_SQL = f"""WITH RECURSIVE {_mining_cte('collection', 0.9)}
, r AS (
  SELECT z.collection, list_filter(z.items, lambda x: x <> y) AS antecedent, [y] AS consequent, z.freq AS fz
  FROM (SELECT *, unnest(items) AS y FROM fi WHERE len(items) >= 2) z
)
SELECT r.collection, r.antecedent, r.consequent, r.fz / x.freq AS confidence,
       (r.fz / x.freq) / (s.freq / n.n) AS lift, r.fz / n.n AS support
FROM r JOIN fi x ON x.collection = r.collection AND x.items = r.antecedent
JOIN fi s ON s.collection = r.collection AND s.items = r.consequent
JOIN n ON n.collection = r.collection
WHERE r.fz / x.freq >= 0.95"""

COOCCURRING_WORD_PAIRS_SQL = f"""WITH {CORPUS_TOKENS_CTE}
, b AS (SELECT f.file_id, f.collection, t.word FROM exam_files f JOIN (SELECT DISTINCT file_id, word FROM nonstop) t
        ON t.file_id = f.file_id)
, n AS (SELECT collection, count(*) AS n FROM exam_files GROUP BY ALL)
, s AS (SELECT collection, word, count(*) AS c FROM b GROUP BY ALL)
, p AS (SELECT x.collection, x.word AS word_a, y.word AS word_b, count(*) AS n_both
        FROM b x JOIN b y ON x.file_id = y.file_id AND x.word < y.word GROUP BY ALL)
SELECT p.collection, p.word_a, p.word_b, p.n_both, sa.c AS n_a, sb.c AS n_b,
       p.n_both / (sa.c + sb.c - p.n_both) AS jaccard
FROM p JOIN n USING (collection) JOIN s sa ON sa.collection = p.collection AND sa.word = p.word_a
JOIN s sb ON sb.collection = p.collection AND sb.word = p.word_b
WHERE p.n_both >= ceil(CAST(0.2 AS DOUBLE) * n.n)"""
