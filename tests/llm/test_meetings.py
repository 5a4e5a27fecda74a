from collections import Counter, defaultdict
from itertools import combinations

from pyspark.sql import functions as F

from lexweave.llm.meetings import assign_block_pairs


def test_block_pairs_are_bounded_and_cover_each_candidate_pair_once(spark):
    node = F.col("id")
    group_key = F.when(node < 200, 0).when(node < 205, 1).otherwise(node)
    nodes_df = spark.range(210).select(
        node.alias("node"), group_key.alias("g"), (node % 4 > 0).alias("passive")
    )
    rows_by_block_pair = defaultdict(list)
    pair_counts = Counter()
    for row in assign_block_pairs(nodes_df, ["g"], F.lit(1 / 20)).collect():
        rows_by_block_pair[row.g, row.low_block, row.high_block].append(row)
    for (_, low, high), rows in rows_by_block_pair.items():
        candidates = [
            (a, b)
            for a, b in combinations(sorted(rows), 2)
            if {a.block, b.block} == {low, high}
        ]
        pair_counts.update(
            (a.node, b.node) for a, b in candidates if not (a.passive and b.passive)
        )
    all_pairs = [*combinations(range(200), 2), *combinations(range(200, 205), 2)]
    assert pair_counts == Counter(
        (a, b) for a, b in all_pairs if a % 4 == 0 or b % 4 == 0
    )
    assert max(map(len, rows_by_block_pair.values())) < 60
