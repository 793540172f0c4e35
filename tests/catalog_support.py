"""A synthetic catalog with edge-case rows, and a brute-force reference search over it."""

import random
import re

GENRES = ["pop", "pop", "rock", "Pop", None]
MARKETS = ["US", "DE", "JP", None]
NAMES = [
    "Alpha",
    "beta",
    "Banana",
    " a",
    "ZEBRA",
    "",
    "Ärger",
    "\N{KELVIN SIGN}",
    "a\nb",
    None,
]
ARTISTS = ["Ona", "Quarry Echo", "ona", None]


def make_catalog(size):
    rng = random.Random(1)

    def sample_nullable_list(values):
        return rng.choices(values, k=rng.randrange(4)) if rng.random() < 0.9 else None

    catalog = []
    for index in range(size):
        item_type = rng.choice(["track", "track", "track", "album", "artist"])
        item = {
            "uri": f"svc:{item_type}:{rng.choice('aZ0é')}{index}",
            "item_type": item_type,
            "name": rng.choice(NAMES),
            "artists": sample_nullable_list(
                [None, *({"name": name} for name in ARTISTS)]
            ),
            "genres": sample_nullable_list(GENRES),
            "markets": sample_nullable_list(MARKETS),
            "release_year": rng.choice([2001, 2002, None]),
        }
        item |= {
            name: rng.choice(["1", "2", None]) for name in ("album", "isrc", "upc")
        }
        item |= {
            name: rng.choice([True, False, None]) for name in ("is_hipster", "is_new")
        }
        catalog.append(item)
    return catalog


def make_search_requests(count):
    rng = random.Random(3)
    filters = {
        "artist": ARTISTS,
        "track": NAMES,
        "genre": GENRES,
        "market": MARKETS,
        "release_year": [2001, 1999],
        "album": ["1", "2"],
        "isrc": ["1"],
        "upc": ["2"],
        "tag_hipster": [True, False],
        "tag_new": [True, False],
    }
    return [
        {
            "request_id": request_id,
            "item_types": rng.choice(
                [None, "album,artist", "track, album", "track,track", ""]
            ),
            "wildcard": rng.choice([None, None, "a%", "%a", "%a%", "%b", "z%", "%k%"]),
            "offset_min": rng.choice([0, 0, 3, 25]),
            "offset_max": 25,
        }
        | {
            name: rng.choice(values)
            for name, values in filters.items()
            if rng.random() < 0.15
        }
        for request_id in range(count)
    ]


def make_playlist_requests(count):
    rng = random.Random(2)
    requests = [
        {
            "request_id": request_id,
            "listener_id": rng.randrange(4),
            "num_songs": rng.choice([None, -1, 0, 1, 4, 50]),
            "genre": rng.choice([*GENRES, "unknown"]),
            "market": rng.choice([None, *MARKETS]),
            "tag_hipster": rng.choice([True, False, None]),
            "tag_new": rng.choice([True, False, None, None]),
        }
        for request_id in range(count)
    ]
    return requests + requests[:5]


def get_playlist_size(request):
    return 10 if request["num_songs"] is None else max(request["num_songs"], 0)


def matches_filters(item, request):
    item_values = {
        name: [item.get(name)] for name in ("album", "isrc", "upc", "release_year")
    } | {
        "track": [item.get("name")],
        "artist": [artist["name"] for artist in item.get("artists") or [] if artist],
        "genre": item["genres"] or [],
        "market": item["markets"] or [],
    }
    fields_match = all(
        request.get(name) in (None, *values) for name, values in item_values.items()
    )
    tags_match = all(
        item[f"is_{tag}"] or not request.get(f"tag_{tag}") for tag in ("hipster", "new")
    )
    return fields_match and tags_match


def filter_catalog(catalog, request, item_type="track"):
    items = (
        item
        for item in catalog
        if item["item_type"] == item_type and matches_filters(item, request)
    )
    return sorted(items, key=lambda item: item["uri"])


def matching(items, wildcard):
    if wildcard is None:
        return items
    pattern = re.compile(
        wildcard.replace("%", ".*"), re.ASCII | re.IGNORECASE | re.DOTALL
    )
    return [
        item
        for item in items
        if item["name"] is not None and pattern.fullmatch(item["name"])
    ]


def get_item_id(item):
    return item["uri"].rpartition(":")[2]
