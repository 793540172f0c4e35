import random
import textwrap
from collections import Counter
from itertools import combinations, pairwise

import pytest

from listenlab.llm.license_templates import TEMPLATES, LICENSE_TEXTS
from listenlab.llm.licenses import scan_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_python_operators,
    random_text,
    random_words,
)
from tests.support import assert_rows_equal, collect_tuples


def non_overlapping_dice_scores(words, template):
    """Return the Dice coefficients of greedily selected non-overlapping spans, highest first."""
    template_counts = Counter(pairwise(template))
    bigrams = list(pairwise(words))
    dice_by_span = {
        (start, end + 1): 2
        * (Counter(bigrams[start:end]) & template_counts).total()
        / (end - start + template_counts.total())
        for start, end in combinations(range(len(bigrams) + 1), 2)
    }
    selected_spans = []
    for start, end in sorted(
        dice_by_span, key=lambda span: (-dice_by_span[span], span[0], -span[1])
    ):
        if all(
            end <= other_start or other_end <= start
            for other_start, other_end in selected_spans
        ):
            selected_spans.append((start, end))
    return [dice_by_span[span] for span in selected_spans]


@pytest.mark.parametrize("min_dice", [0.6, 0.8])
def test_length_pruning_matches_brute_force(spark, min_dice):
    rng = random.Random(1)
    template = random_words(rng, 12, vocabulary=3)
    texts = [
        random_words(rng, rng.randrange(2, 40), rng.choice([3, 4])) for _ in range(200)
    ]
    docs = make_documents_df(spark, enumerate(map(" ".join, texts)))
    scanned = scan_licenses(docs, [("own", " ".join(template))], min_dice)
    scores = [non_overlapping_dice_scores(words, template) for words in texts]
    assert 10 < sum(doc_scores[0] >= min_dice for doc_scores in scores) < 190
    expected = [
        (doc_id, [dice for dice in doc_scores if dice >= min_dice])
        for doc_id, doc_scores in enumerate(scores)
    ]
    assert_rows_equal(scanned.select("doc_id", "licenses.dice"), expected)


def test_distinguishes_similar_templates_in_block_comments(spark):
    def embed_in_comment(text):
        lines = textwrap.indent(textwrap.fill(text.upper(), 30), " * ")
        return f"{random_text(0, 40)}\n/*\n{lines}\n */ {random_text(1, 40)}"

    docs = make_documents_df(
        spark, enumerate(embed_in_comment(text) for _, text in TEMPLATES)
    )
    for doc_id, matches in collect_tuples(scan_licenses(docs), "doc_id", "licenses"):
        assert [tuple(match.values())[:3] for match in matches] == [
            (TEMPLATES[doc_id][0], 1, 40)
        ]


def test_detects_edited_and_multiple_licenses_without_false_positives(spark):
    expected = {
        dict(LICENSE_TEXTS)["MIT"].replace("any person", "anybody"): ["MIT"],
        "Code: BSD 3-Clause. Photos: CC BY-NC 4.0": ["CC-BY-NC-4.0", "BSD-3-Clause"],
        f"{random_text(0, 50_000)} Released under the MIT licence.": ["MIT"],
        "She studied at MIT, and all of the rights to the license are reserved.": [],
    }
    scanned = scan_licenses(make_documents_df(spark, enumerate(expected)))
    assert_rows_equal(scanned.select("text", "licenses.license"), expected.items())
    assert not get_python_operators(scanned)


def test_reports_each_occurrence_of_adjacent_similar_and_repeated_licenses(spark):
    names = ["BSD-3-Clause", "BSD-2-Clause", "MIT", "MIT"]
    docs = make_documents_df(
        spark, [(1, "\n\n".join(dict(LICENSE_TEXTS)[name] for name in names))]
    )
    [(matches,)] = collect_tuples(scan_licenses(docs), "licenses")
    matches = sorted(matches, key=lambda match: match["start_word"])
    assert [(match["license"], match["dice"]) for match in matches] == [
        (name, 1) for name in names
    ]
    assert all(a["end_word"] == b["start_word"] for a, b in pairwise(matches))


def test_handles_null_duplicate_and_empty_inputs(spark):
    rows = [(doc_id, text, []) for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (None, "CC0 1.0", ["CC0-1.0"]),
        *[(0, "CC BY 4.0 " * 3, ["CC-BY-4.0"] * 3)] * 2,
    ]
    docs = make_documents_df(spark, [row[:2] for row in rows])
    scanned = scan_licenses(docs)
    assert sorted(scanned.columns) == sorted(docs.columns)
    assert_rows_equal(scanned.select("doc_id", "text", "licenses.license"), rows)
    assert_rows_equal(scan_licenses(make_documents_df(spark, [])), [])
