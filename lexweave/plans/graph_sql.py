"""DuckDB SQL equivalents of the ``graph`` plans that can be expressed in SQL."""

from lexweave.plans.shared_sql import EDGES, TEST, TRAIN

WITH_DEGREES = f"""WITH RECURSIVE {EDGES},
degrees AS (SELECT src AS node, count(*) AS degree FROM edges GROUP BY src)"""

_ALL_REQUESTS = "SELECT request_id AS run, start_node AS node FROM community_requests"
_FIRST_REQUEST = f"{_ALL_REQUESTS} ORDER BY request_id LIMIT 1"


def pushes(seeds_query: str, epsilon: float, max_steps: int = 1000) -> str:
    """Build the ``state`` CTE with PageRank scores and residuals after the final push step.

    ``seeds_query`` must return ``run`` and ``node`` columns.
    """
    return f"""
history(step, run, node, p, r) AS (
    SELECT 0, run, node, 0::DOUBLE, 1::DOUBLE FROM ({seeds_query})
    UNION ALL (
        WITH earlier AS MATERIALIZED (
            SELECT *, coalesce(r / degree > {epsilon}::DOUBLE + 1e-15, false) AS is_pushing
            FROM history LEFT JOIN degrees USING (node)
            WHERE step < {max_steps}
            QUALIFY bool_or(is_pushing) OVER (PARTITION BY run))
        SELECT step + 1, run, node, sum(p), sum(r)
        FROM (SELECT step, run, node, if(is_pushing, p + 0.3 * r, p) AS p,
                     if(is_pushing, 0.35 * r, r) AS r
              FROM earlier
              UNION ALL
              SELECT step, run, dst, 0, 0.35 * r / degree
              FROM earlier JOIN edges ON src = node WHERE is_pushing)
        GROUP BY step, run, node)),
state AS (SELECT * FROM history QUALIFY step = max(step) OVER (PARTITION BY run))"""


def sweep(seeds_query: str, epsilon: float) -> str:
    """Build the ``prefixes`` CTE with cut metrics for every prefix of each request's ranking."""
    return f"""{WITH_DEGREES}, {pushes(seeds_query, epsilon)},
ranking AS (
    SELECT run, node, p, max_volume, (row_number() OVER (
               PARTITION BY run ORDER BY node <> start_node, round(p, 12) DESC, node
           ))::INT AS rank
    FROM state JOIN community_requests ON request_id = run WHERE p > 0),
gains AS (
    SELECT own.*, count(*) AS degree, sum(if(other.rank < own.rank, -1, 1)) AS gain
    FROM ranking own JOIN edges ON src = own.node
    LEFT JOIN ranking other ON other.run = own.run AND other.node = dst
    GROUP BY ALL),
prefixes AS (
    SELECT *, (sum(degree) OVER so_far)::BIGINT AS volume,
           (sum(gain) OVER so_far)::BIGINT AS boundary, boundary / volume AS conductance
    FROM gains WINDOW so_far AS (PARTITION BY run ORDER BY rank))"""


_COMMUNITY_CTES = f"""{sweep(_FIRST_REQUEST, 1e-4)},
members AS (
    SELECT node, p FROM prefixes
    WHERE rank <= (SELECT rank FROM prefixes ORDER BY conductance, rank LIMIT 1))"""

_ALL_COMMUNITIES_CTES = f"""{sweep(_ALL_REQUESTS, 1e-4)},
winners AS (
    SELECT * FROM prefixes WHERE volume <= coalesce(max_volume, volume)
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY conductance, rank) = 1),
members AS (
    SELECT prefixes.* FROM prefixes JOIN winners USING (run) WHERE prefixes.rank <= winners.rank)"""

OUT_DEGREES = f"{WITH_DEGREES} SELECT * FROM degrees"

_ALL_NODES = "SELECT 0 AS run, src AS node FROM edges UNION SELECT 0, dst FROM edges"
FIRST_PUSH = f"{WITH_DEGREES}, {pushes(_ALL_NODES, 0.1, max_steps=1)} SELECT node, p, r FROM state"

PERSONALIZED_SCORES = f"""{WITH_DEGREES}, {pushes(_FIRST_REQUEST, 1e-5)}
SELECT node, nullif(p, 0) AS p, r FROM state"""

CONDUCTANCE_PROFILE = f"""{sweep(_FIRST_REQUEST, 1e-5)}
SELECT rank, node, p, volume, boundary, conductance FROM prefixes"""

COMMUNITY = f"{_COMMUNITY_CTES} SELECT * FROM members"

COMMUNITY_EDGES = f"""{_COMMUNITY_CTES}
SELECT * FROM edges WHERE src IN (SELECT node FROM members) AND dst IN (SELECT node FROM members)"""

UNDIRECTED_GRAPH = f"""{WITH_DEGREES},
links AS (SELECT DISTINCT src, dst FROM edges WHERE src <> dst),
added AS (SELECT dst AS src, src AS dst FROM links EXCEPT SELECT * FROM links)
SELECT src AS node, list(dst ORDER BY dst) AS neighbours, count(*) FILTER (is_added) AS n_added
FROM (SELECT *, false AS is_added FROM links UNION ALL SELECT *, true FROM added) GROUP BY src"""

RELATED_PAGES = f"""{sweep(_ALL_REQUESTS, 1e-4)}
SELECT run AS request_id, rank - 1 AS rank, node, p FROM ranking
WHERE ranking.rank BETWEEN 2 AND 11"""

REQUESTED_COMMUNITIES = f"""{_ALL_COMMUNITIES_CTES}
SELECT request_id,
       (SELECT coalesce(list(node ORDER BY rank), []) FROM members WHERE run = request_id) AS nodes,
       volume, boundary, conductance
FROM community_requests LEFT JOIN winners ON run = request_id"""

COMMUNITY_TOPICS = f"""{_ALL_COMMUNITIES_CTES}, {TRAIN},
carried AS (
    SELECT DISTINCT run, node, label
    FROM members JOIN (SELECT doc_id AS node, unnest(labels) AS label FROM train) USING (node))
SELECT run AS request_id, label, count(*) AS n_pages, count(*) / n_labelled AS share
FROM carried JOIN (SELECT run, count(DISTINCT node) AS n_labelled FROM carried GROUP BY run)
USING (run) GROUP BY run, label, n_labelled"""

_LABELLED_PAGES = """
SELECT DISTINCT label_id AS run, doc_id AS node
FROM train JOIN label_dictionary ON list_contains(labels, label)"""
PROPAGATED_LABELS = f"""{WITH_DEGREES}, {TRAIN}, {TEST}, {pushes(_LABELLED_PAGES, 1e-3)},
winners AS (
    SELECT node AS doc_id, label, p FROM state JOIN label_dictionary ON label_id = run WHERE p > 0
    QUALIFY row_number() OVER (PARTITION BY node ORDER BY round(p, 9) DESC, run) = 1)
SELECT doc_id, label, p FROM (SELECT DISTINCT doc_id FROM test) LEFT JOIN winners USING (doc_id)"""

PAGE_COMPONENTS = f"""{WITH_DEGREES},
links AS (SELECT src, dst FROM edges UNION SELECT dst, src FROM edges),
smallest(node, component) USING KEY (node) AS (
    SELECT DISTINCT src, src FROM links
    UNION ALL (
        SELECT dst, min(changed.component)
        FROM smallest changed JOIN links ON src = changed.node
        JOIN recurring.smallest known ON known.node = dst
        WHERE changed.component < known.component GROUP BY dst))
SELECT node, component, count(*) OVER whole AS n_nodes, (sum(degree) OVER whole)::BIGINT AS volume
FROM smallest LEFT JOIN degrees USING (node) WINDOW whole AS (PARTITION BY component)"""
