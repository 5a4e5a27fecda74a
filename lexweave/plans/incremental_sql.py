"""DuckDB SQL equivalents of the ``incremental`` plans, using full recomputation."""

from lexweave.plans.shared_sql import BIGRAMS, TRAIN, word_counts

CURRENT_WORD_COUNTS = f"""
WITH {TRAIN},
newest AS (SELECT * FROM train QUALIFY line_id = max(line_id) OVER (PARTITION BY doc_id))
{word_counts("newest")}"""

MERGED_BIGRAM_TOTALS = f"""
WITH {BIGRAMS}
SELECT word1, word2, pub_year, sum(n)::BIGINT AS n, max(delivery) AS last_delivery
FROM bigrams GROUP BY ALL"""
