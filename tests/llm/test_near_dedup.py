"""Tests comparing near-duplicate detection with a brute-force all-pairs reference."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np

from prepkit.llm.components import connected_components
from prepkit.llm.minhash import CirculantMinHash
from prepkit.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    mark_near_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    generate_text,
    tally,
)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force(rows):
    shingle_sets = [shingles(text) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 75 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            for member in (merged := components[a] | components[b]):
                components[member] = merged
    min_ids = [
        min({rows[i][0] for i in component} - {None}, default=None)
        for component in components
    ]
    return Counter(
        (doc_id, len(s), root, doc_id == root)
        for (doc_id, _), s, root in zip(rows, shingle_sets, min_ids)
    )


def make_near_duplicates():
    """Build groups near the Jaccard threshold: edited copies, sliding windows and boilerplate."""
    rng = random.Random(0)
    base_words = generate_text(1, 120).split()
    source_words = generate_text(2, 400).split()
    edited_copies = [
        " ".join(
            f"edit{n}x{i}" if rng.random() < 0.02 else word
            for i, word in enumerate(base_words)
        )
        for n in range(70)
    ]
    sliding_windows = [" ".join(source_words[i : i + 100]) for i in range(0, 300, 12)]
    with_boilerplate = [
        generate_text(3, 100) + generate_text(100 + n, 12 + n) for n in range(50)
    ]
    at_threshold = [
        " ".join(f"w{n}" for n in range(num_words)) for num_words in (104, 79)
    ]
    below_threshold = [
        " ".join(f"v{n}" for n in range(num_words)) for num_words in (104, 78)
    ]
    texts = [
        *edited_copies,
        *sliding_windows,
        *with_boilerplate,
        *at_threshold,
        *below_threshold,
    ]
    return list(zip(rng.sample(range(1000), len(texts)), texts))


def test_components_match_brute_force_when_candidate_groups_span_many_blocks(spark):
    rows = [*make_near_duplicates(), *EDGE_CASE_ROWS]
    docs_df = documents(spark, rows).selectExpr("*", "'stale' AS kept")
    marked_df = mark_near_duplicates(docs_df, SimilarityConfig(block_shingles=4_096))
    assert tally(
        marked_df, "doc_id", "n_shingles", "component_id", "kept"
    ) == brute_force(rows)


def test_keeps_one_row_per_component_with_or_without_duplicate_rows(spark):
    text = generate_text(1, 200)
    rows = [(1, text), (2, text + " more"), (3, generate_text(2, 200))]
    for num_copies in (1, 3):
        deduped_df = drop_near_duplicates(documents(spark, rows * num_copies))
        assert tally(deduped_df, "doc_id") == Counter([(1,), (3,)])


def test_empty_table(spark):
    assert mark_near_duplicates(documents(spark, [])).collect() == []


def test_signature_values_are_minima_under_circulant_shifts():
    initial_perm, circulant_perm = CirculantMinHash.draw_permutations(64, seed=1)
    members = np.array([3, 17, 40, 63], np.uint64)
    (signature,) = CirculantMinHash(initial_perm, circulant_perm).signatures(
        [members], 32
    )
    minima = [
        np.roll(circulant_perm, -shift)[initial_perm[members]].min()
        for shift in range(32)
    ]
    assert signature.tolist() == minima


def test_signatures_estimate_jaccard_similarity():
    hasher = CirculantMinHash(*CirculantMinHash.draw_permutations(2**16, seed=2))
    a, b = hasher.signatures([np.arange(7_000), np.arange(1_000, 8_000)], 2_048)
    assert abs(np.mean(a == b) - 0.75) < 0.03


def test_connected_components_of_shuffled_path_and_star_graphs(table):
    path_nodes = random.Random(3).sample(range(40), 40)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((150, leaf) for leaf in range(100, 200)),
    ]
    assert dict(connected_components(table(edges, "a int, b int")).collect()) == {
        **dict.fromkeys(range(1, 40), 0),
        **dict.fromkeys(range(101, 200), 100),
    }
