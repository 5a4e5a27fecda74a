"""DuckDB reference queries for the ``relational`` plans."""

from lexweave.plans.shared_sql import (
    BIGRAMS,
    EDGES,
    LABELS,
    TEST,
    TOKENS,
    TRAIN,
    UNIGRAMS,
    token_counts,
    word_counts,
    words,
)

DOCUMENT_SIZES = f"""
SELECT line_id, doc_id, len({LABELS})::INT AS n_labels, length(text)::INT AS n_chars,
       len({TOKENS})::INT AS n_tokens
FROM train_docs"""

DOCUMENT_LABELS = f"""
SELECT line_id, generate_subscripts(labels, 1)::INT AS label_no, doc_id, unnest(labels) AS label
FROM (SELECT line_id, doc_id, {LABELS} AS labels FROM train_docs)"""

FOREGROUND_ROWS = "SELECT * FROM bigram_counts WHERE pub_year = 1960 AND n > 0"

WORDS_WITH_LABEL_COUNTS = f"""
WITH {TRAIN}, {TEST},
frequencies AS (
    SELECT line_id, word, count(*) AS tf
    FROM (SELECT line_id, unnest(tokens) AS word FROM test) GROUP BY ALL)
SELECT line_id, word, label, tf, n FROM frequencies JOIN ({word_counts("train")}) USING (word)"""

BIGRAMS_WITH_FIRST_WORD_COUNT = f"""
WITH {UNIGRAMS},
totals AS (SELECT word AS word1, pub_year, sum(n)::BIGINT AS word1_n FROM unigrams GROUP BY ALL)
SELECT ngram, pub_year, n, word1, word1_n
FROM (SELECT *, {words("ngram")}[1] AS word1 FROM bigram_counts)
LEFT JOIN totals USING (word1, pub_year)"""

STOP_LIST_MATCHES = """
SELECT word, ngram, pub_year, n FROM unigram_counts RIGHT JOIN stop_words ON ngram = word"""

VOCABULARY_OVERLAP = f"""
WITH {TRAIN}, {UNIGRAMS}
SELECT word, n AS doc_n, unigram_n
FROM ({token_counts("train")})
FULL JOIN (SELECT word, sum(n)::BIGINT AS unigram_n FROM unigrams GROUP BY ALL) USING (word)"""

SHARED_WORD_PROFILES = f"""
WITH {TRAIN}, {TEST}, {UNIGRAMS},
by_decade AS (
    SELECT word, (10 * floor(pub_year / 10))::INT AS decade, sum(n)::BIGINT AS decade_n
    FROM unigrams GROUP BY ALL)
SELECT word, label, decade, by_label.n AS train_n, in_test.n AS test_n, decade_n
FROM ({word_counts("train")}) by_label
JOIN ({token_counts("test")}) in_test USING (word)
JOIN by_decade USING (word)"""

DOCUMENTS_WITH_DICTIONARY = """
SELECT line_id,
       (SELECT coalesce(list(label ORDER BY label_id), []) FROM label_dictionary) AS dictionary,
       (SELECT coalesce(list(label_id ORDER BY label_id), []) FROM label_dictionary
        WHERE list_contains(string_split(label_list, ','), label)) AS label_ids
FROM test_docs"""

WORD_PROBABILITIES = f"""
WITH {UNIGRAMS}
SELECT word, n, count(*) OVER () AS n_words, (sum(n) OVER ())::BIGINT AS total_n,
       (n + 1) / (n_words + total_n) AS p
FROM (SELECT word, sum(n)::BIGINT AS n FROM unigrams GROUP BY ALL)"""

INCOMING_LINKS = f"""
WITH {EDGES} SELECT dst AS node, list(src ORDER BY src) AS sources FROM edges GROUP BY ALL"""

RECORDS_PER_BIGRAM = "SELECT ngram, count(*) AS n_rows FROM bigram_counts GROUP BY ALL"

WORD_TOTALS_PER_YEAR = """
SELECT ngram, pub_year, coalesce(sum(n), 0)::BIGINT AS total_n FROM unigram_counts GROUP BY ALL"""

RECENCY_WEIGHTED_COUNTS = """
SELECT ngram, n_rows, folded[1] AS recent_n, folded[2] AS peak_n
FROM (SELECT ngram, count(*) AS n_rows,
             list_reduce(list([n, n]::DOUBLE[] ORDER BY pub_year, n),
                         lambda s, x: [0.9 * s[1] + x[1], greatest(s[2], 0.9 * s[1] + x[1])]
             ) AS folded
      FROM bigram_counts WHERE ngram IS NOT NULL AND pub_year IS NOT NULL AND n >= 0
      GROUP BY ngram)"""

COUNT_SUMMARIES = """
SELECT ngram, count(*) AS n_values, avg(n) AS mean_n, list(n ORDER BY n DESC)[1:3] AS top_counts
FROM bigram_counts WHERE n IS NOT NULL GROUP BY ngram"""

WORD_COUNTS_BY_YEAR = f"""
WITH {UNIGRAMS}
SELECT word, map_from_entries(list((pub_year, n) ORDER BY pub_year)) AS by_year
FROM (SELECT word, pub_year, sum(n)::BIGINT AS n FROM unigrams GROUP BY ALL) GROUP BY word"""

FIRST_WORD_COUNTS_BY_YEAR = f"""
WITH {BIGRAMS}
SELECT word1, n_bigrams, map_from_entries(list((pub_year, n) ORDER BY pub_year)) AS by_year
FROM (SELECT word1, pub_year, sum(n)::BIGINT AS n FROM bigrams GROUP BY ALL)
JOIN (SELECT word1, count(DISTINCT word2) AS n_bigrams FROM bigrams GROUP BY ALL) USING (word1)
GROUP BY word1, n_bigrams"""

BIGRAM_TABLE_TOTALS = """
SELECT count(*) AS n_rows, count(DISTINCT ngram) AS n_ngrams,
       coalesce(sum(n), 0)::BIGINT AS total_n,
       min(pub_year) AS first_year, max(pub_year) AS last_year
FROM bigram_counts"""

DISTINCT_BIGRAM_ROWS = "SELECT DISTINCT * FROM bigram_counts"

RANKED_BIGRAMS = f"""
WITH {BIGRAMS}
SELECT *, row_number() OVER (ORDER BY score DESC, word1, word2) AS rank
FROM (SELECT word1, word2, sum(n)::BIGINT AS score FROM bigrams GROUP BY ALL)"""

MOST_LINKED_PAGES = f"""
WITH {EDGES}
SELECT (row_number() OVER (ORDER BY in_degree DESC, node))::INT AS rank, *
FROM (SELECT dst AS node, count(*) AS in_degree FROM edges GROUP BY ALL) QUALIFY rank <= 50"""

KNOWN_TITLES = """
SELECT doc_id AS title FROM train_docs UNION SELECT doc_id FROM test_docs
UNION SELECT src FROM adjacency UNION SELECT unnest(targets) FROM adjacency"""

RECORD_YEARS = f"""
WITH {UNIGRAMS},
yearly AS (SELECT word, pub_year, sum(n)::BIGINT AS n FROM unigrams GROUP BY ALL),
records AS (
    SELECT * FROM yearly
    QUALIFY n > coalesce(max(n) OVER (
        PARTITION BY word ORDER BY pub_year ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), -1))
SELECT word, list(struct_pack(pub_year, n) ORDER BY pub_year) AS records
FROM records GROUP BY word"""
