"""DuckDB SQL equivalents of the ``bayes`` plans."""

from lexweave.plans.shared_sql import TEST, TOKENS, TRAIN, word_counts


def model(documents: str = "train", min_count: int = 1) -> str:
    """Build the ``counts`` and ``label_model`` CTEs for a model trained on ``documents``."""
    return f"""
counts AS (
    SELECT * FROM ({word_counts(documents)})
    QUALIFY sum(n) OVER (PARTITION BY word) >= {min_count}),
label_model AS (
    SELECT label, n_docs, coalesce(n_tokens, 0)::BIGINT AS n_tokens,
           ln((n_docs + 1) / sum(n_docs + 1) OVER ()) AS log_prior,
           (SELECT count(DISTINCT word) FROM counts) AS vocab_size
    FROM (SELECT label, count(*) AS n_docs
          FROM (SELECT unnest(labels) AS label FROM {documents}) GROUP BY ALL)
    LEFT JOIN (SELECT label, sum(n) AS n_tokens FROM counts GROUP BY ALL) USING (label))"""


def classify(documents: str = "test", key: str = "doc_id") -> str:
    """Build the ``scores`` and ``predictions`` CTEs by summing per-token log probabilities."""
    return f"""
scores AS (
    SELECT {key}, label,
           log_prior + fsum(ln((coalesce(n, 0) + 1) / (n_tokens + vocab_size))) AS log_score
    FROM (SELECT * FROM (SELECT {key}, unnest(tokens) AS word FROM {documents}), label_model
          WHERE word IN (SELECT word FROM counts))
    LEFT JOIN counts USING (word, label)
    GROUP BY {key}, label, log_prior),
predictions AS (
    SELECT {key}, min(label) AS label, arg_min(log_score, label) AS log_score
    FROM (SELECT * FROM scores
          QUALIFY log_score >= max(log_score) OVER (PARTITION BY {key}) - 1e-6)
    GROUP BY {key})"""


_TRAINING_CTES = f"WITH {TRAIN}, {model()}"
_PREDICTION_CTES = f"{_TRAINING_CTES}, {TEST}, {classify()}"
_N_CORRECT = "count(*) FILTER (list_contains(labels, label))"

EVENT_COUNTS = f"""{_TRAINING_CTES}
SELECT 'label_word' AS event, label, word, n FROM counts
UNION ALL SELECT 'label_tokens', label, NULL, n_tokens FROM label_model
UNION ALL SELECT 'label', label, NULL, n_docs FROM label_model WHERE label <> '*'
UNION ALL
SELECT 'all_labels', NULL, NULL,
       sum(len(labels) + len(list_filter(labels, lambda label: label = '*')))::BIGINT
FROM train HAVING count(*) > 0"""

WORD_COUNTS = f"{_TRAINING_CTES} SELECT * FROM counts"

LABEL_MODEL = f"{_TRAINING_CTES} SELECT * FROM label_model"

LABEL_PRIORS = f"{_TRAINING_CTES} SELECT label, n_docs, log_prior FROM label_model"

LABEL_TOTALS = f"{_TRAINING_CTES} SELECT label, n_tokens FROM label_model"

VOCABULARY_SIZE = (
    f"{_TRAINING_CTES} SELECT count(DISTINCT word) AS vocab_size FROM counts"
)

LABEL_SCORES = f"{_PREDICTION_CTES} SELECT * FROM scores"

PAGE_PREDICTIONS = f"{_PREDICTION_CTES} SELECT * FROM predictions"

LANGUAGE_PREDICTIONS = f"""
WITH prose AS (
    SELECT doc_id, lang, [lang] AS labels, {TOKENS} AS tokens
    FROM documents WHERE text IS NOT NULL),
train AS (SELECT * FROM prose WHERE doc_id % 5 <> 0 AND lang IS NOT NULL),
test AS (SELECT * FROM prose WHERE doc_id % 5 = 0),
{model()}, {classify()}
SELECT * FROM predictions"""

ACCURACY = f"""{_PREDICTION_CTES}
SELECT count(*) AS n_test, count(label) AS n_predicted, {_N_CORRECT} AS n_correct,
       n_correct / nullif(n_test, 0) AS accuracy
FROM test LEFT JOIN predictions USING (doc_id)"""

CONFUSION_MATRIX = f"""{_PREDICTION_CTES}
SELECT gold_label, label AS predicted_label, count(*) AS n_docs,
       count(*) / sum(count(*)) OVER (PARTITION BY gold_label) AS share
FROM (SELECT doc_id, unnest(list_distinct(labels)) AS gold_label FROM test)
LEFT JOIN predictions USING (doc_id)
GROUP BY gold_label, label"""

MOST_INFORMATIVE_WORDS = f"""{_TRAINING_CTES},
odds AS (
    SELECT *, sum(n) OVER (PARTITION BY word) - n AS m, sum(n) OVER () - n_tokens AS rest
    FROM counts JOIN label_model USING (label))
SELECT label,
       (row_number() OVER (PARTITION BY label ORDER BY (n + 1) / (m + 1) DESC, word))::INT AS rank,
       word, n,
       ln((n + 1) / (n_tokens + vocab_size)) - ln((m + 1) / (rest + vocab_size)) AS log_ratio
FROM odds QUALIFY rank <= 20"""

CROSS_VALIDATION = f"WITH {TRAIN}" + " UNION ALL ".join(
    f"""(
WITH own AS (SELECT * FROM train WHERE (line_id % 5 + 5) % 5 = {fold}),
rest AS (SELECT * FROM train WHERE (line_id % 5 + 5) % 5 <> {fold}),
{model("rest")}, {classify("own", "line_id")}
SELECT {fold} AS fold, count(*) AS n_docs, {_N_CORRECT} AS n_correct, n_correct / n_docs AS accuracy
FROM own LEFT JOIN predictions USING (line_id) HAVING count(*) > 0)"""
    for fold in range(5)
)

PRUNING_REPORT = f"WITH {TRAIN}, {TEST}" + " UNION ALL ".join(f"""(
WITH {model("train", min_count)}, {classify()}
SELECT {min_count} AS min_count, (SELECT count(DISTINCT word) FROM counts) AS vocab_size,
       (SELECT count(*) FROM counts) AS n_entries, {_N_CORRECT} AS n_correct,
       n_correct / nullif(count(*), 0) AS accuracy
FROM test LEFT JOIN predictions USING (doc_id))""" for min_count in (1, 2, 5, 20))
