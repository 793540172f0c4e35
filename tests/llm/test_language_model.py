import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from listenlab.llm import seating
from listenlab.llm.language_model import SamplingConfig, train_language_model
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, random_text
from tests.support import assert_rows_equal, records, collect_tuples

FAST_SAMPLING = SamplingConfig(burn_in=0, samples=2)


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


def make_markov_text(rng, count):
    """Generate text from a Markov chain in which each word has two likely successors."""
    words = [rng.randrange(30)]
    while len(words) < count:
        words.append(
            (7 * words[-1] + rng.randrange(30 if rng.random() < 0.1 else 2)) % 30
        )
    return " ".join(f"W{word}" for word in words)


TRAINING_TEXTS = [make_markov_text(random.Random(n), 60) for n in range(100)] + [
    "la " * 900,
    *EDGE_CASE_TEXTS,
]


@pytest.fixture(scope="module")
def model(spark):
    rows = [*enumerate(TRAINING_TEXTS), (None, "no id")]
    return train_language_model(
        make_documents_df(spark, rows), FAST_SAMPLING, shard_bytes=8_000
    )


def reference_gibbs_table_counts(customers, weight, discount, steps):
    """Gibbs-sample Chinese restaurant process table counts, reseating one customer per step."""
    rng, table_sizes, table_counts = random.Random(0), [customers], []
    for _ in range(steps):
        table_sizes[rng.choices(range(len(table_sizes)), table_sizes)[0]] -= 1
        table_sizes = [size for size in table_sizes if size] + [0]
        table_weights = [size - discount if size else weight for size in table_sizes]
        table_sizes[rng.choices(range(len(table_sizes)), table_weights)[0]] += 1
        table_counts.append(np.count_nonzero(table_sizes))
    return table_counts


@pytest.mark.parametrize(
    ("customers", "weight"), [(1, 3.0), (2, 0.1), (5, 0.5), (9, 4.0)]
)
def test_block_sampler_matches_sequential_gibbs_sampler(customers, weight):
    inputs = np.full(30_000, customers), np.full(30_000, weight)
    block_samples = seating.sample_table_counts(*inputs, 0.7, np.random.default_rng(0))
    gibbs_samples = reference_gibbs_table_counts(customers, weight, 0.7, 30_000)
    frequencies = [
        np.bincount(samples, minlength=customers + 1) / 30_000
        for samples in (block_samples, gibbs_samples)
    ]
    assert frequencies[0] == pytest.approx(frequencies[1], abs=0.02)


@pytest.mark.parametrize("discount", [0.3, 0.85])
@pytest.mark.parametrize("weight", [1e-30, 0.5, 20.0, 150.0, 2_000.0, 1e9])
def test_sampler_matches_exact_mean_and_std_for_large_counts(discount, weight):
    table_counts = np.arange(601)
    likelihoods = seating.log_stirling_numbers(600, discount)[
        600
    ] + table_counts * math.log(weight)
    likelihoods = np.exp(likelihoods - likelihoods.max())
    mean = np.average(table_counts, weights=likelihoods)
    std = math.sqrt(np.average((table_counts - mean) ** 2, weights=likelihoods))
    inputs = np.full(20_000, 600), np.full(20_000, weight)
    samples = seating.sample_table_counts(*inputs, discount, np.random.default_rng(0))
    assert samples.mean() == pytest.approx(mean, abs=0.1 * std + 0.01)
    assert samples.std() == pytest.approx(std, rel=0.05, abs=0.02)


def test_counts_and_base_scores_match_brute_force_on_edge_cases(spark, model):
    counts = Counter(token for text in TRAINING_TEXTS for token in tokens(text))
    assert (model.tokens, model.types) == (counts.total(), len(counts))
    rows = (
        list(
            enumerate(
                [
                    *EDGE_CASE_TEXTS,
                    "w1 W7 unseen é",
                    random_text(0, 50_000),
                    TRAINING_TEXTS[0],
                ]
            )
        )
        * 2
    )

    def compute_expected_row(doc_id, text):
        token_counts = [counts[token] for token in tokens(text)]
        smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
        base_score = sum(math.log10((c + 0.1) / smoothed_total) for c in token_counts)
        return doc_id, len(token_counts), sum(c > 0 for c in token_counts), base_score

    scores = records(
        model.score(
            make_documents_df(spark, [*rows, (None, "no id")]), shard_bytes=40_000
        )
    )
    scores.sort(key=lambda row: row["doc_id"])
    for row, input_row in zip(
        scores, sorted(rows, key=lambda row: row[0]), strict=True
    ):
        assert tuple(row.values())[:4] == pytest.approx(
            compute_expected_row(*input_row)
        )
        assert row["perplexity"] == pytest.approx(
            10 ** (-row["score"] / row["n_tokens"])
        )
    assert_rows_equal(model.score(make_documents_df(spark, [])), [])


def test_first_token_probabilities_sum_to_one(spark, model):
    words = sorted(
        {token.decode() for text in TRAINING_TEXTS for token in tokens(text)[:-1]}
    ) + ["?"]
    pairs = [f"{first} {second}" for first in words for second in words]
    texts = ["", *words, *pairs]
    scores = dict(
        collect_tuples(
            model.score(make_documents_df(spark, enumerate(texts))), "doc_id", "score"
        )
    )
    probs = {text: 10 ** scores[doc_id] for doc_id, text in enumerate(texts)}
    # Let g(a) = 1 / P(end of text | a). The probability that a text starts with word a is then
    # P(a) * g(a), which also equals P(a) plus the sum of P(a b) * g(b) over all words b.
    word_probs = np.array([probs[word] for word in words])
    pair_probs = np.array([probs[pair] for pair in pairs]).reshape(len(words), -1)
    g = np.linalg.solve(np.diag(word_probs) - pair_probs, word_probs)
    assert probs[""] + word_probs @ g == pytest.approx(1)


def test_held_out_perplexity_beats_unigram_and_shuffled_baselines(spark, model):
    text = make_markov_text(random.Random("held out"), 500)
    shuffled = " ".join(random.Random(0).sample(text.split(), 500))
    scored = model.score(make_documents_df(spark, enumerate([text, shuffled])))
    original_row, shuffled_row = records(scored.orderBy("doc_id"))
    assert original_row["perplexity"] < 5
    assert 25 < 10 ** (-original_row["base_score"] / 501) < shuffled_row["perplexity"]
    first_total, second_total = (customers for customers, _ in model.root_totals)
    bigrams = {
        pair for text in TRAINING_TEXTS for pair in pairwise([None, *tokens(text)])
    }
    assert (
        first_total != second_total
        and len(bigrams) < min(first_total, second_total) < model.tokens
    )


def test_scores_match_closed_form_when_seating_is_deterministic(spark):
    config = SamplingConfig(
        0.5, 2.0, root_discount=0.25, root_strength=1.0, burn_in=0, samples=1
    )
    model = train_language_model(make_documents_df(spark, [(1, "a b")]), config)
    p_unknown = (1 + 0.25 * 3) / 4 / (1 + 3)
    p_known = p_unknown + 0.75 / (1 + 3)
    p_seen_bigram = (0.5 + 2.5 * p_known) / 3
    p_unseen_bigram = 2.5 * p_known / 3
    expected = [p_seen_bigram**3, p_unseen_bigram**3, 2.5 * p_unknown / 3 * p_known]
    scored = model.score(make_documents_df(spark, enumerate(["a b", "b a", "c"])))
    assert_rows_equal(
        scored.select("doc_id", "score"), enumerate(map(math.log10, expected))
    )


def test_empty_corpus_model_treats_all_tokens_as_unknown(spark):
    model = train_language_model(make_documents_df(spark, []), FAST_SAMPLING)
    assert_rows_equal(
        model.score(make_documents_df(spark, [(1, "a b")])), [(1, 3, 0, 0.0, 0.0, 1.0)]
    )
