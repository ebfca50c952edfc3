"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from ratecast.llm import near_dedup, probminhash
from ratecast.llm.components import find_connected_components
from ratecast.llm.near_dedup import (
    NearDedupConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from ratecast.llm.queries import near_duplicate_groups
from ratecast.sources.workspace import staging
from tests.llm.support import (
    documents,
    edge_case_rows,
    random_text,
    read_table_rows,
    with_conflicting_columns,
    check_and_drop_conflicting_columns,
)
from tests.support import create_dataframe


def count_shingles(text: str) -> Counter:
    words = text.lower().encode().split()
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def probability_jaccard(left: Counter, right: Counter) -> float:
    weights = Counter((left[shingle], right[shingle]) for shingle in left | right)
    return sum(
        count
        / sum(
            other_count * max(a / x, b / y) for (a, b), other_count in weights.items()
        )
        for (x, y), count in weights.items()
        if x and y
    )


def connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(members) for node, members in components.items()}


def brute_force_clusters(rows: list[tuple]) -> dict[int, int]:
    counts = {doc_id: count_shingles(text) for doc_id, text in rows}
    inverted_index = defaultdict(list)
    for doc_id, shingles in counts.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    pairs = {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }

    def is_near_duplicate(left: Counter, right: Counter) -> bool:
        shared = sum(left[shingle] for shingle in left.keys() & right.keys())
        return (
            2 * shared >= left.total()
            and probability_jaccard(left, right) >= 0.8 - 1e-9
        )

    return connected_components(
        counts, [(a, b) for a, b in pairs if is_near_duplicate(counts[a], counts[b])]
    )


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def test_signatures_estimate_similarity_and_upper_bound_holds():
    rng = random.Random(1)
    base = random_text(1, 40)
    texts = [
        base,
        f"{base} {base} {base[:90]}",
        apply_random_edits(base, 3, rng),
        f"{base} {'ha ' * 30}",
        "ha " * 9,
        "",
        "a b",
    ]
    shingles = probminhash.build_weighted_shingles(pa.array(texts), 5)
    signatures = probminhash.compute_signatures(shingles, 4096)
    bounds = probminhash.similarity_upper_bounds(shingles)
    for i, j in combinations(range(len(texts)), 2):
        exact = probability_jaccard(count_shingles(texts[i]), count_shingles(texts[j]))
        assert probminhash.similarity(shingles, i, j) == pytest.approx(exact)
        assert (signatures[i] == signatures[j]).mean() == pytest.approx(exact, abs=0.03)
        assert bounds[i, j] >= exact - 1e-12


def test_signatures_are_independent_of_early_stopping_and_batching(monkeypatch):
    texts = [random_text(n, 3**n) for n in range(8)]
    batched = probminhash.compute_signatures(
        probminhash.build_weighted_shingles(pa.array(texts), 5), 64
    )
    monkeypatch.setattr(probminhash, "ARRIVALS_AT_ONCE", 2**30)
    unbatched = [
        probminhash.compute_signatures(
            probminhash.build_weighted_shingles(pa.array([text]), 5), 64
        )[0]
        for text in texts
    ]
    np.testing.assert_array_equal(batched, unbatched)


@pytest.mark.parametrize("block_docs", [256, 8])
def test_clusters_match_brute_force_for_chains_large_clusters_and_borderline_pairs(
    spark, block_docs
):
    rng = random.Random(2)
    chain = [random_text(1, 100)]
    for _ in range(40):
        chain.append(apply_random_edits(chain[-1], 1, rng))
    large_cluster = [
        apply_random_edits(random_text(2, 150), rng.choice([0, 1, 1, 1, 3, 5]), rng)
        for _ in range(200)
    ]
    common_passage = [
        f"{random_text(3, 80)} {random_text(100 + n, rng.randint(5, 40))}"
        for n in range(60)
    ]
    exactly_at_threshold = [random_text(4, 12), random_text(4, 14)]
    texts = [
        *chain,
        *large_cluster,
        *common_passage,
        *exactly_at_threshold,
        large_cluster[0].upper(),
        "",
        " ",
        "a",
        "b",
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    clusters_df = find_near_duplicates(
        documents(spark, rows), NearDedupConfig(block_docs=block_docs)
    )
    assert dict(
        clusters_df.select("doc_id", "class_id").collect()
    ) == brute_force_clusters(rows)


def test_comparison_cost_is_linear_in_cluster_size(spark, monkeypatch):
    original_compare = near_dedup._compare
    tile_sizes = []

    def compare_spy(tiles_df, similarity):
        tile_sizes.extend(
            row["count"] for row in tiles_df.groupBy("tile").count().collect()
        )
        return original_compare(tiles_df, similarity)

    monkeypatch.setattr(near_dedup, "_compare", compare_spy)
    base = random_text(1, 100)
    docs_df = documents(spark, [(n, f"{base} {n}") for n in range(1000)])
    assert (
        find_near_duplicates(docs_df, NearDedupConfig(block_docs=40))
        .filter("kept")
        .count()
        == 1
    )
    assert sum(tile_sizes) < 1100 and max(tile_sizes) < 80


def test_keeps_one_unmodified_row_per_cluster_for_edge_cases(spark):
    rows = [*edge_case_rows(), (5, random_text(-500, 199_000))]
    deduped_rows = check_and_drop_conflicting_columns(
        drop_near_duplicates(with_conflicting_columns(documents(spark, rows)))
    )
    assert set(deduped_rows) <= set(rows)
    assert Counter(doc_id for doc_id, _ in deduped_rows) == Counter(
        [-3, -4, -5, -6, -7, -8, -(2**63), 2**63 - 1, None, None]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_connected_components_use_min_node_as_root_for_chains_and_stars(spark):
    rng = random.Random(3)
    chain = rng.sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((900, n) for n in range(100, 400)),
        (1000, 1001),
        (1001, 1000),
    ]
    with staging(spark, "components") as store:
        roots_df = find_connected_components(
            create_dataframe(spark, "root bigint, node bigint", map(sorted, edges)),
            store,
        )
        expected = connected_components(
            {node for edge in edges for node in edge}, edges
        )
        assert dict(roots_df.collect()) == {
            node: root for node, root in expected.items() if node != root
        }


def test_query_matches_brute_force(spark, corpus):
    clusters = dict(
        near_duplicate_groups(spark, str(corpus)).select("doc_id", "class_id").collect()
    )
    assert clusters == brute_force_clusters(
        read_table_rows(corpus, "documents", "doc_id", "text")
    )
