"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

WHITESPACE_CHARS = r" \t\n\x0b\f\r"
TOKENS = rf"regexp_extract_all(regexp_replace(text, '[^\w{WHITESPACE_CHARS}]', '', 'g'), '\w+')"
LABELS = "list_filter(string_split(label_list, ','), lambda piece: piece <> '')"


def words(column: str) -> str:
    """Return a SQL expression that splits a column on ASCII whitespace."""
    return f"regexp_extract_all({column}, '[^{WHITESPACE_CHARS}]+')"


def _documents(table: str) -> str:
    return f"""
    SELECT line_id, doc_id, delivery, {LABELS} AS labels, {TOKENS} AS tokens
    FROM {table} WHERE doc_id IS NOT NULL AND label_list IS NOT NULL AND text IS NOT NULL"""


TRAIN = f"train AS ({_documents('train_docs')})"
TEST = f"test AS ({_documents('test_docs')})"

UNIGRAMS = """unigrams AS (
    SELECT ngram AS word, pub_year, n FROM unigram_counts
    WHERE ngram IS NOT NULL AND pub_year IS NOT NULL AND n >= 0)"""

BIGRAMS = f"""bigrams AS (
    SELECT ngram, pieces[1] AS word1, pieces[2] AS word2, pub_year, n, delivery
    FROM (SELECT *, {words('ngram')} AS pieces FROM bigram_counts)
    WHERE len(pieces) = 2 AND pub_year IS NOT NULL AND n >= 0)"""

EDGES = """edges AS (
    SELECT * FROM (SELECT src, unnest(targets) AS dst FROM adjacency)
    WHERE src <> '' AND dst <> '')"""


def word_counts(table: str) -> str:
    """Return a query that counts occurrences per word and label in tokenized documents."""
    return f"""
    SELECT word, label, count(*) AS n
    FROM (SELECT unnest(tokens) AS word, label
          FROM (SELECT tokens, unnest(labels) AS label FROM {table}))
    GROUP BY ALL"""


def token_counts(table: str) -> str:
    """Return a query that counts occurrences per word in tokenized documents."""
    return f"""
    SELECT word, count(*) AS n FROM (SELECT unnest(tokens) AS word FROM {table}) GROUP BY ALL"""


def bucket(word: str, n_buckets: str | int = 1_000_000) -> str:
    """Return a SQL expression that hashes a token to its feature index."""
    unsigned_hash = f"""list_reduce(
        list_transform(string_split({word}, ''), lambda letter: ascii(letter)::BIGINT),
        lambda h, code: (h * 31 + code) % 4294967296)"""
    signed_hash = f"(({unsigned_hash} + 2147483648) % 4294967296 - 2147483648)"
    return f"(({signed_hash} % {n_buckets} + {n_buckets}) % {n_buckets})::INT"
