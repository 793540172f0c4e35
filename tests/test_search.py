import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from listenlab.functions.wildcards import WILDCARDS, encode_wildcard
from listenlab.operators import scopes, search
from tests.catalog_support import (
    filter_catalog,
    make_catalog,
    make_search_requests,
    matching,
)
from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    get_physical_plan,
    records,
    table,
    collect_tuples,
)

CATALOG = make_catalog(600)
REQUESTS = make_search_requests(200)


def expected_hits_per_type():
    for request in REQUESTS:
        item_types = "track" if request["item_types"] is None else request["item_types"]
        for item_type in set(item_types.split(",")):
            candidates = filter_catalog(CATALOG, request, item_type)
            yield request, item_type, matching(candidates, request["wildcard"])


@pytest.fixture
def catalog(spark):
    return table(spark, "music_catalog", CATALOG)


@pytest.fixture
def requests(spark):
    return table(spark, "search_requests", REQUESTS)


def test_match_counts_equal_brute_force_with_broadcast_disabled(
    requests, catalog, configure, monkeypatch
):
    monkeypatch.setattr(scopes, "MAX_BROADCAST_BYTES", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    counts_df = search.count_matches(requests, catalog)
    assert_rows_equal(
        counts_df,
        [
            (r["request_id"], item_type, len(hits))
            for r, item_type, hits in expected_hits_per_type()
        ],
    )
    plan = get_executed_plan(counts_df)
    assert "Broadcast" not in plan and "Cartesian" not in plan


def test_pages_equal_slices_of_all_hits(requests, catalog):
    expected = [
        (request["request_id"], item_type, offset, item["uri"], item["name"])
        for request, item_type, hits in expected_hits_per_type()
        for offset, item in enumerate(hits)
        if 0 <= offset - request["offset_min"] < 10
    ]
    assert_rows_equal(
        search.get_result_pages(requests, catalog).drop("artist"), expected
    )


def test_catalog_range_scans_match_full_scan(requests, catalog):
    searches_df = scopes.with_scope_id(
        requests.withColumn("item_type", lit("track"))
    ).withColumns({"wildcard": encode_wildcard(col("wildcard")), "depth": lit(12)})
    hits_df = search.find_first_hits(catalog, searches_df, first_range=10)
    expected = [
        (request["request_id"], offset, item["uri"])
        for request in REQUESTS
        for offset, item in enumerate(
            matching(filter_catalog(CATALOG, request), request["wildcard"])[:12]
        )
    ]
    actual_df = searches_df.join(hits_df, ["scope_id", "wildcard"]).select(
        "request_id", "hit_offset", "uri"
    )
    assert_rows_equal(actual_df, expected)


def test_random_item_is_the_hit_at_the_sampled_offset(requests, catalog):
    sampled_df = search.sample_random_items(requests, catalog)
    rows = records(sampled_df)
    assert len(rows) == len(REQUESTS) and any(row["uri"] for row in rows)
    for row in rows:
        request = REQUESTS[row["request_id"]]
        assert request["wildcard"] in (None, row["wildcard"])
        assert request["offset_min"] <= row["hit_offset"] <= request["offset_max"]
        hits = matching(
            filter_catalog(CATALOG, request, row["item_type"]), row["wildcard"]
        )
        assert row["uri"] == next(
            (item["uri"] for item in hits[row["hit_offset"] :]), None
        )


def test_search_params_are_sampled_uniformly(spark):
    request_rows = [
        {"request_id": n, "item_types": "track,track,album"} for n in range(20_000)
    ]
    valid_df, _ = search.validate_offsets(table(spark, "search_requests", request_rows))
    samples = records(search.sample_search_params(valid_df))
    distributions = {
        "item_type": {"track": 2 / 3, "album": 1 / 3},
        "wildcard": dict.fromkeys(WILDCARDS, 1 / 78),
        "hit_offset": dict.fromkeys(range(21), 1 / 21),
    }
    for column, expected in distributions.items():
        counts = Counter(row[column] for row in samples)
        assert counts.keys() == expected.keys()
        for value, prob in expected.items():
            assert abs(counts[value] - prob * len(request_rows)) < 5 * math.sqrt(
                prob * len(request_rows)
            )


def test_invalid_offsets_are_rejected_with_a_reason(spark):
    offsets = [(None, None), (1000, 1000), (-1, 5), (0, 1001), (30, None)]
    rows = [{"offset_min": low, "offset_max": high} for low, high in offsets]
    valid_df, invalid_df = search.validate_offsets(
        table(spark, "search_requests", rows)
    )
    assert collect_tuples(valid_df, "offset_min", "offset_max") == [
        (0, 20),
        (1000, 1000),
    ]
    assert collect_tuples(invalid_df, "reason") == [
        ("offset_min is negative",),
        ("offset_max is above 1000",),
        ("offset_min is above offset_max",),
    ]


def test_reachable_count_is_capped_by_max_offset(spark):
    tracks = [
        {"uri": str(n), "name": "a", "genres": ["pop", "pop", None]}
        for n in range(1_100)
    ]
    tracks.append({"uri": "unnamed", "genres": ["rock"]})
    catalog_df = table(
        spark, "music_catalog", [track | {"item_type": "track"} for track in tracks]
    )
    assert_rows_equal(
        search.count_reachable_by_genre(catalog_df),
        [("pop", 1_100, 21, 1_001, 3 / 78), ("rock", 1, 0, 0, 0.0)],
    )


def test_large_offset_does_not_raise_pre_shuffle_limit_for_other_requests(
    spark, catalog
):
    rows = [
        {
            "request_id": request_id,
            "wildcard": wildcard,
            "offset_min": offset,
            "offset_max": offset,
        }
        for request_id, (wildcard, offset) in enumerate(
            [("a%", 4), ("%b%", search.MAX_OFFSET)]
        )
    ]
    plan = get_physical_plan(
        search.sample_random_items(table(spark, "search_requests", rows), catalog)
    )
    assert "row_number(), 5, Partial" in plan and "row_number(), 1001, Partial" in plan
