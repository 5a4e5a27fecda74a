"""DuckDB reference queries for the ``text`` plans."""

from lexweave.plans.shared_sql import TRAIN, bucket, token_counts

DOCUMENT_TOKENS = f"WITH {TRAIN} SELECT line_id, tokens FROM train"

LABELLED_TOKENS = f"""
WITH {TRAIN}
SELECT line_id, unnest(tokens) AS word, label
FROM (SELECT line_id, tokens, unnest(labels) AS label FROM train)"""

DOCUMENT_FEATURES = f"""
WITH {TRAIN}
SELECT line_id,
       list_sort(list_distinct(list_transform(tokens, lambda word: {bucket("word")}))) AS features
FROM train"""

FEATURE_COLLISIONS = f"""
WITH {TRAIN},
sizes(n_buckets) AS (VALUES (1000), (10000), (100000), (1000000)),
loads AS (
    SELECT n_buckets, feature, count(*) AS n
    FROM (SELECT n_buckets, {bucket("word", "n_buckets")} AS feature
          FROM ({token_counts("train")}), sizes)
    GROUP BY ALL)
SELECT n_buckets, coalesce(sum(n), 0)::BIGINT AS n_words, count(n) AS used_buckets,
       coalesce(sum(n) FILTER (n > 1), 0)::BIGINT AS colliding_words,
       coalesce(max(n), 0) AS max_load
FROM sizes LEFT JOIN loads USING (n_buckets) GROUP BY n_buckets"""
