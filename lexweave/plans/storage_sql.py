"""DuckDB reference queries for the ``storage`` plans."""

from lexweave.plans import bayes_sql, graph_sql, phrases_sql
from lexweave.plans.shared_sql import LABELS, TEST, TRAIN, token_counts

STORED_DOCUMENTS = f"SELECT line_id, doc_id, {LABELS} AS labels, text FROM train_docs"

RESTARTED_COUNTS = f"""
WITH {TRAIN}, {TEST}
SELECT unnest([1, 2]) AS run, * FROM ({token_counts("train")})
UNION ALL SELECT 3, * FROM ({token_counts("test")})"""

EXPORTED_BIGRAMS = (
    "SELECT concat(ngram, chr(9), pub_year, chr(9), n) AS line FROM bigram_counts"
)

KEYED_EVENTS = f"""
SELECT CASE event
           WHEN 'all_labels' THEN 'Y=*'
           WHEN 'label' THEN 'Y=' || label
           ELSE 'Y=' || label || ',W=' || coalesce(word, '*')
       END AS event_key, n
FROM ({bayes_sql.EVENT_COUNTS})"""

EXPORTED_EVENTS = f"SELECT event_key || chr(9) || n AS line FROM ({KEYED_EVENTS})"

EXPORTED_PHRASES = f"""{phrases_sql.year_scoring_ctes(1960)}
SELECT phrase, printf('%.11e', score)::DOUBLE AS score FROM measured WHERE score IS NOT NULL"""

EXPORTED_COMMUNITY = graph_sql.COMMUNITY
