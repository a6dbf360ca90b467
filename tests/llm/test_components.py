import itertools
import random
from collections import Counter

from furrow.llm.components import connected_components
from furrow.llm.tiles import build_tiles
from furrow.small_tables import create_local_df
from tests.building import collect_sorted


def test_finds_components_of_path_and_star_graphs_across_tasks(spark):
    shuffled_ids = random.Random(0).sample(range(-900, -600), 300)
    groups = [range(400), shuffled_ids, range(1000, 1300), range(2**62, 2**62 + 12)]
    edges = [
        *itertools.pairwise(groups[0]),
        *itertools.pairwise(groups[1]),
        *itertools.permutations(groups[3], 2),
    ]
    edges += [(1299, node) for node in groups[2]] + [(5000, 5000), (5001, None), (0, 1)]
    result_df = connected_components(
        create_local_df(spark, edges, "left_id long, right_id long"), links_per_task=150
    )
    assert collect_sorted(result_df) == sorted(
        (node, min(group)) for group in groups for node in group
    )


def test_each_pair_with_unsettled_member_appears_in_exactly_one_bounded_tile(spark):
    settled_by_id = {member_id: member_id >= 30 for member_id in range(150)}
    members = [
        ("crowd", member_id, 1, is_settled)
        for member_id, is_settled in settled_by_id.items()
    ]
    members += [("alone", 1, 1, False), ("done", 1, 1, True), ("done", 2, 1, True)]
    members_df = create_local_df(
        spark, members, "bucket string, id long, weight int, settled boolean"
    )
    pair_counts = Counter()
    for bucket, left, right in build_tiles(
        members_df, spark.range(150), block_rows=10
    ).collect():
        assert bucket == "crowd" and max(len(left), len(right)) <= 25
        pairs = (
            itertools.product(left, right) if right else itertools.combinations(left, 2)
        )
        pair_counts.update(tuple(sorted((a.id, b.id))) for a, b in pairs)
    assert pair_counts == Counter(
        pair
        for pair in itertools.combinations(settled_by_id, 2)
        if not all(map(settled_by_id.get, pair))
    )
