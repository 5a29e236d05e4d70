import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from footfall.llm import near_duplicates, open_buckets, plans
from footfall.llm.kernels import darts
from footfall.llm.kernels import words as word_hashes
from footfall.llm.kernels.arrays import mix64
from footfall.llm.kernels.darts import JaccardScorer, Sketcher, dart_minhash
from footfall.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_clusters,
)
from tests.brute_force import components
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import (
    write_corpus_from_texts,
    make_documents,
    make_documents_with_ids,
    generate_text,
    with_conflicting_columns,
    words,
    split_words,
)


def apply_random_edits(base_words, seed, n_edits):
    edited = list(base_words)
    for index in random.Random(seed).sample(range(len(edited)), n_edits):
        edited[index] = f"edit{seed}x{index}"
    return edited


def brute_force_clusters(texts, is_candidate_pair=lambda a, b: True):
    shingles = [
        Counter(zip(*(split_words(text)[n:] for n in range(5)))) for text in texts
    ]
    labels = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (
            is_candidate_pair(a, b)
            and (shingles[a] & shingles[b]).total()
            / (shingles[a] | shingles[b]).total()
            >= 0.8
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return [
        (n, label, labels.count(label), n == label) for n, label in enumerate(labels)
    ]


def make_borderline_texts():
    """Return texts with pairwise similarities on both sides of the threshold.

    Includes edited copies of a base text, chains of successive edits, and texts sharing a passage.
    """
    texts = [apply_random_edits(words(n % 3, 120), n, 1 + n % 4) for n in range(60)]
    for n in range(100, 130):
        texts.append(apply_random_edits(texts[-1], n, 1 + n % 3))
    texts += [words("passage", 80) + words(n % 20, 5 + n) for n in range(40)]
    texts += [words("loop", 20) * n for n in (1, 2, 9, 10)]
    return [" ".join(text) for text in texts] + [
        generate_text(n) for n in range(200, 220)
    ]


@pytest.fixture
def verified_pairs(monkeypatch):
    counts = []
    original_verify = near_duplicates._verified

    def verify_spy(pairs, *args):
        counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_verified", verify_spy)
    return counts


@pytest.mark.parametrize("n_elements, scale", [(3, 1.0), (40, 0.2), (5000, 4.0)])
def test_dart_minhash_collision_rate_matches_weighted_jaccard(n_elements, scale):
    weights = scale * (0.01 + np.random.default_rng(0).random((2, n_elements)))
    elements = np.tile(mix64(np.arange(1, n_elements + 1, dtype=np.uint64)), 2)
    first, second = dart_minhash(
        elements, weights.ravel(), np.repeat([0, 1], n_elements), 2, 4000
    )
    similarity = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert (first == second).mean() == pytest.approx(similarity, abs=0.03)


def test_sketch_is_independent_of_other_texts_in_batch():
    sketcher = Sketcher(5, 25, 5)
    texts = [generate_text(1, 3000), "", "one", generate_text(2, 7)]
    assert sketcher(texts).to_pylist() == [
        sketcher([text])[0].as_py() for text in texts
    ]


def test_sketch_is_independent_of_chunk_size(monkeypatch):
    texts = [generate_text(1, 3000), "", "漢字とかな" * 9 + "x" * 40, "é" * 30]
    expected = Sketcher(5, 25, 5)(texts)
    monkeypatch.setattr(word_hashes, "STRETCH_CHARACTERS", 7)
    monkeypatch.setattr(darts, "STRIPS_AT_ONCE", 50)
    assert Sketcher(5, 25, 5)(texts) == expected


def test_scripts_without_spaces_are_tokenized_by_character():
    text = "".join(map(chr, range(0x4E00, 0x4E00 + 1004)))
    assert JaccardScorer(5)([text], [f"{text[:500]}あ{text[501:]}"]) == [995 / 1005]
    assert JaccardScorer(1)(["ab漢字cd"], ["AB 漢, 字 cd"]) == [1]


def test_distinguishes_long_words_that_collide_under_polynomial_hashing():
    first, second = (
        "".join(pair[n.bit_count() % 2] for n in range(2048)) for pair in ("ab", "ba")
    )
    assert JaccardScorer(5)([first], [second]) == [0]


def test_clusters_match_brute_force(spark, tmp_path, either_join):
    texts = make_borderline_texts()
    clusters_df = plans.near_duplicates(spark, write_corpus_from_texts(tmp_path, texts))
    assert_same_rows(clusters_df, brute_force_clusters(texts))


@pytest.mark.parametrize("pairs_per_entry", [0, 1000])
def test_clusters_all_near_duplicates_within_a_bucket(
    spark, monkeypatch, verified_pairs, pairs_per_entry
):
    monkeypatch.setattr(near_duplicates, "PAIRS_PER_ENTRY", pairs_per_entry)
    monkeypatch.setattr(open_buckets, "CROWDED", 2)
    monkeypatch.setattr(open_buckets, "TILE_ROWS", 2)
    texts = make_borderline_texts()
    buckets = Sketcher(5, 1, 1)(texts).field("buckets").to_pylist()
    clusters_df = find_near_duplicate_clusters(
        make_documents(spark, texts),
        likeness=SimilarityConfig(bands=1, rows_per_band=1),
    )
    assert_same_rows(
        clusters_df, brute_force_clusters(texts, lambda a, b: buckets[a] == buckets[b])
    )
    assert len(verified_pairs) >= 2 + (pairs_per_entry == 0)


def test_verified_pair_count_is_linear_for_hot_buckets_and_shared_passages(
    spark, verified_pairs
):
    n = 1500
    edited_texts = [
        " ".join(apply_random_edits(words("hot", 200), seed, 1)) for seed in range(n)
    ]
    shared_passage_texts = [
        f"{generate_text('passage', 84)} {generate_text(seed, 12)}" for seed in range(n)
    ]
    clusters_df = find_near_duplicate_clusters(
        make_documents(
            spark, edited_texts + shared_passage_texts + [generate_text("copy")] * n
        )
    )
    assert Counter(
        size for (size,) in collect_rows(clusters_df.select("class_size"))
    ) == {n: 2 * n, 1: n}
    assert sum(verified_pairs) <= 2 * n * SimilarityConfig().bands


def test_templated_pages_cluster_correctly_without_all_pairs_join(spark, monkeypatch):
    n = 12_000
    rng = random.Random(0)
    template = words("template", 200)
    slot_values_by_doc = [[rng.randrange(40) for _ in range(8)] for _ in range(n)]
    texts, doc_ids_by_slots = [], defaultdict(list)
    for doc_id, slot_values in enumerate(slot_values_by_doc):
        template[10::24] = [f"value{value}" for value in slot_values]
        texts.append(" ".join(template))
        # Four matching slots give a Jaccard similarity of 176 / 216, above the threshold;
        # three give 171 / 221, below it.
        for slots in combinations(enumerate(slot_values), 4):
            doc_ids_by_slots[slots].append(doc_id)
    edges = [
        (first, other)
        for first, *others in doc_ids_by_slots.values()
        for other in others
    ]
    labels = components(edges, range(n))
    sizes = Counter(labels.values())
    final_join_pair_counts = []
    original_pairs = open_buckets.ActiveBuckets.pairs

    def pairs_spy(buckets, *args):
        final_join_pair_counts.append(buckets.n_pairs)
        return original_pairs(buckets, *args)

    monkeypatch.setattr(open_buckets.ActiveBuckets, "pairs", pairs_spy)
    expected = [
        (doc_id, label, sizes[label], doc_id == label)
        for doc_id, label in labels.items()
    ]
    assert_same_rows(
        find_near_duplicate_clusters(make_documents(spark, texts)), expected
    )
    assert len(edges) > 1000 and 0 < sum(final_join_pair_counts) < 200 * n


EDGE_CASE_ROWS = [
    *[
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "..."),
        (5, "Two words"),
        (6, "two, WORDS!"),
        (7, "two"),
    ],
    *[
        (8, generate_text(8)),
        (8, generate_text(8)),
        (8, generate_text(9)),
        (None, generate_text(8) + " more"),
        (None, generate_text(10)),
    ],
    *[
        (11, generate_text(11, 100_000)),
        (12, generate_text(11, 90_000)),
        (13, generate_text(11, 50_000)),
    ],
    *[
        (14, generate_text(14, 54)),
        (15, generate_text(14, 44)),
        (16, generate_text(16, 54)),
        (17, generate_text(16, 43)),
    ],
]


def test_assigns_clusters_to_edge_case_rows(spark):
    docs = with_conflicting_columns(
        make_documents_with_ids(spark, EDGE_CASE_ROWS), "class_id"
    )
    singletons = [
        (doc_id, doc_id, 1, True) for doc_id in (3, 4, 7, 8, None, 13, 16, 17)
    ]
    pairs = [(first + n, first, 2, n == 0) for first in (1, 5, 11, 14) for n in (0, 1)]
    duplicates = [(8, 8, 3, True), (8, 8, 3, True), (None, 8, 3, False)]
    assert_same_rows(
        find_near_duplicate_clusters(docs), singletons + pairs + duplicates
    )


def test_keeps_exactly_one_row_per_cluster(spark, either_join):
    docs = with_conflicting_columns(
        make_documents_with_ids(spark, EDGE_CASE_ROWS), "class_id"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [1, 3, 4, 5, 7, 8, 8, None, 11, 13, 14, 16, 17]
    assert_same_rows(
        deduplicated_df.select("doc_id"), [(doc_id,) for doc_id in expected]
    )
