"""DuckDB SQL equivalents of the ``phrases`` plans."""

from lexweave.plans.shared_sql import BIGRAMS, TRAIN, UNIGRAMS

_FILTERED_NGRAM_CTES = """
kept_unigrams AS (SELECT * FROM unigrams WHERE word NOT IN (SELECT word FROM stop_words)),
kept_bigrams AS (
    SELECT * FROM bigrams
    WHERE word1 NOT IN (SELECT word FROM stop_words)
      AND word2 NOT IN (SELECT word FROM stop_words))"""

_YEARLY_NGRAM_CTES = f"WITH {UNIGRAMS}, {BIGRAMS}, {_FILTERED_NGRAM_CTES}"

_DOCUMENT_NGRAM_CTES = f"""WITH {TRAIN},
neighbours AS (
    SELECT labels, delivery, lower(unnest(tokens)) AS word1, lower(unnest(tokens[2:])) AS word2
    FROM train),
unigrams AS (SELECT labels, delivery, word1 AS word, 1 AS n FROM neighbours),
bigrams AS (SELECT *, 1 AS n FROM neighbours WHERE word2 IS NOT NULL)"""

_DECADES = (
    "(VALUES (1960, 50), (1970, 50), (1980, 50), (1990, 1)) decades(fg_year, weight)"
)


def scoring_ctes(
    runs_query: str, is_foreground: str = "pub_year = fg_year", in_scope: str = "true"
) -> str:
    """Build the ``measured`` CTE with phrase scores for each row of ``runs_query``.

    The query's ``weight`` column sets the phraseness weight for each run.
    """
    return f"""
runs AS MATERIALIZED (SELECT row_number() OVER () AS run, * FROM ({runs_query})),
word_sums AS (
    SELECT run, word, sum(if({is_foreground}, n, 0))::BIGINT AS fg
    FROM runs, kept_unigrams GROUP BY ALL),
pair_sums AS (
    SELECT run, word1, word2, sum(if({is_foreground}, n, 0))::BIGINT AS fg,
           sum(if({is_foreground}, 0, n))::BIGINT AS bg
    FROM runs, kept_bigrams WHERE {in_scope} GROUP BY ALL),
smoothed AS (
    SELECT pairs.*, coalesce(one.fg, 0) AS u1, coalesce(two.fg, 0) AS u2, word_mass,
           (pairs.fg + 1) / sum(pairs.fg + 1) OVER (PARTITION BY pairs.run) AS pf,
           (bg + 1) / sum(bg + 1) OVER (PARTITION BY pairs.run) AS pb
    FROM pair_sums pairs
    LEFT JOIN (SELECT run, sum(fg + 1) AS word_mass FROM word_sums GROUP BY run) USING (run)
    LEFT JOIN word_sums one ON one.run = pairs.run AND one.word = word1
    LEFT JOIN word_sums two ON two.run = pairs.run AND two.word = word2),
measured AS (
    SELECT *, pf * ln(pf / ((u1 + 1) / word_mass * ((u2 + 1) / word_mass))) AS phraseness,
           pf * ln(pf / pb) AS informativeness,
           word1 || '-' || word2 AS phrase, weight * phraseness + 100 * informativeness AS score
    FROM smoothed JOIN runs USING (run))"""


def best(k: int, group_columns: str = "", predicate: str = "true") -> str:
    """Build a query for the top ``k`` rows of ``measured`` per run, ``group_columns`` first."""
    return f"""
SELECT {group_columns} (row_number() OVER (
           PARTITION BY run ORDER BY printf('%.11e', score)::DOUBLE DESC, word1, word2
       ))::INT AS rank, phrase, score
FROM measured WHERE score IS NOT NULL AND {predicate} QUALIFY rank <= {k}"""


def year_scoring_ctes(year: int) -> str:
    """Build the ``measured`` CTE for one foreground year with a phraseness weight of 1."""
    return f"{_YEARLY_NGRAM_CTES}, {scoring_ctes(f'SELECT {year} AS fg_year, 1 AS weight')}"


COUNTS_WITHOUT_STOP_WORDS = f"""{_YEARLY_NGRAM_CTES}
SELECT 'unigram' AS kind, word AS ngram, pub_year, n FROM kept_unigrams
UNION ALL SELECT 'bigram', ngram, pub_year, n FROM kept_bigrams"""

BIGRAM_COUNTS = f"{year_scoring_ctes(1960)} SELECT word1, word2, fg, bg FROM pair_sums"

UNIGRAM_COUNTS = f"{year_scoring_ctes(1960)} SELECT word, fg FROM word_sums"

TOTALS = f"""{year_scoring_ctes(1960)}
SELECT count(*) AS n_bigrams, (SELECT count(*) FROM word_sums) AS n_unigrams,
       coalesce(sum(fg), 0)::BIGINT AS bigram_fg, coalesce(sum(bg), 0)::BIGINT AS bigram_bg,
       (SELECT coalesce(sum(fg), 0)::BIGINT FROM word_sums) AS unigram_fg
FROM pair_sums"""

MEASURES = f"""{year_scoring_ctes(1960)}
SELECT word1, word2, fg, bg, u1, u2, phraseness, informativeness FROM measured"""

CANDIDATES = (
    f"{year_scoring_ctes(1960)} SELECT word1, word2, fg, bg, u1, u2 FROM measured"
)

PHRASENESS = f"{year_scoring_ctes(1960)} SELECT word1, word2, phraseness FROM measured"

INFORMATIVENESS = (
    f"{year_scoring_ctes(1960)} SELECT word1, word2, informativeness FROM measured"
)

TOP_PHRASES_FOR_YEAR = year_scoring_ctes(1960) + best(10)

TOP_PHRASES_BY_YEAR = f"{_YEARLY_NGRAM_CTES}, {scoring_ctes(f'SELECT * FROM {_DECADES}')} {best(50, 'fg_year,')}"

_TOPIC_SCORING = scoring_ctes(
    f"SELECT DISTINCT word AS topic, decades.* FROM topic_words, {_DECADES}",
    in_scope="topic IN (word1, word2)",
)
TOP_PHRASES_BY_TOPIC = (
    f"{_YEARLY_NGRAM_CTES}, {_TOPIC_SCORING} {best(50, 'topic, fg_year,')}"
)

_LABEL_SCORING = scoring_ctes(
    "SELECT label, 1 AS weight FROM label_dictionary", "list_contains(labels, label)"
)
TOP_PHRASES_BY_LABEL = f"{_DOCUMENT_NGRAM_CTES}, {_FILTERED_NGRAM_CTES}, {_LABEL_SCORING} {best(10, 'label,', 'fg > 0')}"

DOCUMENT_NGRAMS = f"""{_DOCUMENT_NGRAM_CTES}
SELECT word AS ngram, delivery, 1 AS n_words, count(*) AS n FROM unigrams GROUP BY ALL
UNION ALL SELECT word1 || ' ' || word2, delivery, 2, count(*) FROM bigrams GROUP BY ALL"""
