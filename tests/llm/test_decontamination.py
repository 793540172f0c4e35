import math
import random
from collections import Counter

import numpy as np
import pytest

from listenlab.llm.decontamination import (
    HammingIndex,
    MatchConfig,
    RollingSimHash,
    drop_contaminated,
    find_leaks,
)
from listenlab.llm.words import Words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df, collect_tuples


def make_benchmark_df(spark, rows):
    return with_conflicting_columns(make_df(spark, "item_id long, text string", rows))


@pytest.mark.parametrize("size", [1, 14, 255, 600])
def test_rolling_simhash_matches_bitwise_majority_per_window(size):
    words = Words([random_text(0, 9_000).encode(), b"same " * 700])
    bits = np.unpackbits(words.hashes().view(np.uint8)).reshape(-1, 64)
    bit_counts = np.array(
        [bits[i : i + size].sum(axis=0) for i in range(len(bits) - size + 1)]
    )
    expected = np.packbits(2 * bit_counts > size).view(np.uint64)
    assert RollingSimHash(words, size).fingerprints(size).tolist() == expected.tolist()


@pytest.mark.parametrize("radius", [0, 3, 7, 9])
def test_hamming_index_radius_search_matches_brute_force(radius):
    rng = random.Random(radius)
    fingerprints = [rng.getrandbits(64) for _ in range(50)] * 2
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), n % 12)) for n in range(2_000)
    )
    probes = [rng.choice(fingerprints) ^ mask for mask in flip_masks]
    index = HammingIndex(np.array(fingerprints, np.uint64), radius)
    assert set(index.search(np.array(probes, np.uint64))) == {
        (i, j)
        for i, probe in enumerate(probes)
        for j, fingerprint in enumerate(fingerprints)
        if (probe ^ fingerprint).bit_count() <= radius
    }


@pytest.mark.parametrize("index_bytes", [2_500, 1 << 20])
def test_finds_copies_regardless_of_position_case_and_punctuation(spark, index_bytes):
    items = [(size, random_text(size, size)) for size in (3, 14, 17, 31, 59, 300, 301)]
    items.append((0, "Wie groß ist die Straße, über die Émile geht?"))
    rows = [(-1, random_text(-1_000, 50_000)), (-2, items[4][1][:150])]
    expected = []
    for item_id, text in items:
        reformatted = text.upper().replace(" ", "»!\n")
        for prefix_len, copy, suffix_len in [
            (0, text, 0),
            (7, reformatted, 0),
            (0, text, 9),
            (33, text, 5),
        ]:
            padding = random_text(-len(rows) - 2_000, prefix_len), random_text(
                5_000, suffix_len
            )
            expected.append((len(rows), item_id, prefix_len, 1.0))
            rows.append((len(rows), f"{padding[0]} {copy} {padding[1]}"))
    leaks = find_leaks(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, items),
        index_bytes=index_bytes,
    )
    assert_rows_equal(leaks, expected)


def test_finds_most_near_duplicates_and_ignores_shuffled_copies(spark):
    rng, items, rows = random.Random(0), [], []
    for item_id in range(100):
        words = random_text(item_id, rng.randrange(40, 120)).split()
        items.append((item_id, " ".join(words)))
        rows.append((-1 - item_id, " ".join(rng.sample(words, len(words)))))
        words[rng.randrange(len(words))] = "changed"
        rows.append((item_id, f"some words before {' '.join(words)} and some after"))
    leaks = collect_tuples(
        find_leaks(make_documents_df(spark, rows), make_benchmark_df(spark, items))
    )
    assert all(
        doc_id == item_id and 0.8 <= score < 1 for doc_id, item_id, _, score in leaks
    )
    assert len(leaks) >= 95


def brute_force_leaks(rows, items):
    def count_shingles(words):
        return Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))

    doc_freq = Counter(
        shingle for _, item in items for shingle in count_shingles(item.split())
    )
    docs = [
        (doc_id, text.split(), set(count_shingles(text.split())))
        for doc_id, text in rows
    ]
    for item_id, item in items:
        item_tf, length = count_shingles(item.split()), len(item.split())
        idf = {
            shingle: math.log1p(len(items) / doc_freq[shingle]) for shingle in item_tf
        }
        item_norm = math.hypot(
            *(count * idf[shingle] for shingle, count in item_tf.items())
        )
        for doc_id, words, doc_shingles in docs:
            if doc_shingles.isdisjoint(item_tf):
                continue
            scores = []
            for start in range(5 - length, len(words) - 4):
                window_tf = count_shingles(
                    words[max(0, start) : start + length]
                ).items()
                window_norm = math.hypot(
                    *(n * idf.get(s, math.log1p(len(items))) for s, n in window_tf)
                )
                dot_product = sum(
                    n * item_tf[s] * idf.get(s, 0) ** 2 for s, n in window_tf
                )
                scores.append(
                    (round(dot_product / window_norm / item_norm, 12), -max(0, start))
                )
            score, neg_start = max(scores)
            if score >= 0.8:
                yield doc_id, item_id, -neg_start, score


def test_truncated_and_edited_copies_match_brute_force(spark):
    # Generate synthetic benchmark items and perturbed copies of each.
    rng, items, texts = random.Random(0), [], []
    for length in range(15, 60, 4):
        words = random_text(length, length).split()
        if length % 3 == 0:
            words[:8] = random_text(0, 8).split()
        if length % 7 == 0:
            words[-7:] = words[:7]
        items.append((length, " ".join(words)))
        edit_pos = rng.randrange(length - 3)
        copies = [words[:-2], words[2:], words[1:-2], words[: length * 85 // 100]]
        copies += [
            words[: length * 3 // 4],
            [*words[:edit_pos], *"xyz", *words[edit_pos + 3 :]],
        ]
        copies += [
            words[:edit_pos] + words[edit_pos + 1 :],
            [*words[1:edit_pos], "x", *words[edit_pos:-1]],
        ]
        for copy in map(" ".join, copies):
            texts += [
                copy,
                f"{random_text(100, 20)} {copy} {random_text(101, 20)}",
                f"{copy} " * 2,
            ]
    rows = list(enumerate(texts))
    expected = list(brute_force_leaks(rows, items))
    assert len(rows) / 2 < len(expected) < len(rows)
    leaks = find_leaks(make_documents_df(spark, rows), make_benchmark_df(spark, items))
    assert leaks.count() == len(expected)
    assert_rows_equal(leaks, expected)


def test_idf_downweights_shingles_shared_across_items(spark):
    shared_text = random_text(0, 60)
    items = [(n, f"{shared_text} question{n}") for n in range(3)]
    docs = make_documents_df(spark, [(1, f"preface {shared_text} unrelated")])
    leaks = find_leaks(docs, make_benchmark_df(spark, items), MatchConfig(radius=11))
    common_weight = 56 * math.log(2) ** 2
    rare_weight = math.log(4) ** 2
    assert_rows_equal(
        leaks.drop("start_word"),
        [(1, n, common_weight / (common_weight + rare_weight)) for n in range(3)],
    )


def test_handles_null_duplicate_and_empty_inputs(spark):
    item = random_text(0, 20)
    halves = " ".join(item.split()[:10]), " ".join(item.split()[10:])
    items = make_benchmark_df(
        spark, [(1, item), (1, item), (2, None), (3, "?!"), (None, "one")]
    )
    clean_rows = list(enumerate([*EDGE_CASE_TEXTS, *halves]))
    docs = make_documents_df(spark, [*clean_rows, (None, item), (-1, item), (-1, item)])
    docs = docs.coalesce(1).sortWithinPartitions("doc_id")
    assert_rows_equal(find_leaks(docs, items), [(-1, 1, 0, 1.0)] * 2)
    assert_rows_equal(
        drop_contaminated(docs, items),
        collect_tuples(make_documents_df(spark, clean_rows)),
    )
    assert_rows_equal(find_leaks(docs, make_benchmark_df(spark, [])), [])
    assert_rows_equal(find_leaks(make_documents_df(spark, []), items), [])
