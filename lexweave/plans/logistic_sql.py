"""DuckDB SQL equivalents of the ``logistic`` plans that can be expressed in SQL."""

from lexweave.plans.shared_sql import TRAIN, bucket

SIGMOID = "1 / (1 + exp(-least(greatest(coalesce(margin, 0), -20), 20)))"


def example_ctes(documents: str) -> str:
    """Build the ``<documents>_features`` and ``<documents>_targets`` CTEs."""
    return f"""
{documents}_features AS MATERIALIZED (
    SELECT DISTINCT line_id, {bucket("word")} AS feature
    FROM (SELECT line_id, unnest(tokens) AS word FROM {documents})),
{documents}_targets AS MATERIALIZED (
    SELECT line_id, delivery, label, list_contains(labels, label)::INT AS y
    FROM {documents}, label_dictionary)"""


def gradient_descent_ctes(steps_query: str) -> str:
    """Build the ``history`` CTE with the weights after each gradient descent step.

    Step ``t`` trains on the rows of ``steps_query`` with that value of ``t``.
    """
    return f"""
steps AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY t, label) AS n_docs FROM ({steps_query})),
history(t, label, feature, weight) AS (
    SELECT DISTINCT 0, label, feature, 0::DOUBLE FROM label_dictionary, train_features
    UNION ALL (
        WITH earlier AS MATERIALIZED (SELECT * FROM history WHERE t < (SELECT max(t) FROM steps)),
        margins AS (
            SELECT line_id, label, sum(weight) AS margin
            FROM train_features JOIN earlier USING (feature) GROUP BY ALL),
        slopes AS (
            SELECT label, feature, sum((y - {SIGMOID}) / n_docs) AS slope
            FROM steps JOIN margins USING (line_id, label) JOIN train_features USING (line_id)
            WHERE t = (SELECT max(t) + 1 FROM earlier) GROUP BY ALL)
        SELECT t + 1, label, feature, (1 - 2 * rate * 1e-4) * weight + rate * coalesce(slope, 0)
        FROM (SELECT *, 0.5 / (t + 1) ** 2 AS rate FROM earlier)
        LEFT JOIN slopes USING (label, feature)))"""


_EXAMPLES = f"WITH RECURSIVE {TRAIN}, {example_ctes('train')}"
_EPOCHS = f"{_EXAMPLES}, {gradient_descent_ctes('SELECT unnest(range(1, 21)) AS t, * FROM train_targets')}"

TARGETS = f"{_EXAMPLES} SELECT line_id, label, y FROM train_targets"

BATCH_WEIGHTS = f"{_EPOCHS} SELECT label, feature, weight FROM history WHERE t = 20"

LIKELIHOOD_TRACE = f"""{_EPOCHS},
epochs AS (SELECT unnest(range(21))::INT AS t),
margins AS (
    SELECT t, line_id, label, sum(weight) AS margin
    FROM train_features JOIN history USING (feature) GROUP BY ALL),
fits AS (
    SELECT t, y, {SIGMOID} AS p
    FROM (SELECT * FROM epochs, train_targets) LEFT JOIN margins USING (t, line_id, label))
SELECT t AS epoch, coalesce(fsum(y * ln(p) + (1 - y) * ln(1 - p)), 0) AS log_likelihood
FROM epochs LEFT JOIN fits USING (t) GROUP BY t"""
