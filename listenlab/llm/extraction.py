"""Extract the main text of web pages using per-host wrapper induction.

A wrapper captures what a single page cannot show: which text belongs to the site template, which
slots hold links, and which DOM branch contains most of the variable text across the site. It also
records markup hints such as ``nav`` or ``class="comments"``, so extraction still works reasonably
well for a host with only one page.

A wrapper that is too large for one row is split into one row per slot. Each page is then joined
with only the slots it fills. It needs nothing else from the wrapper, so the extracted text is the
same either way.
"""

import functools
import json
import zlib
from collections.abc import Iterable, Iterator
from itertools import dropwhile, takewhile

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode_outer,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    sha2,
    spark_partition_id,
    struct,
    to_json,
    unhex,
)

from listenlab.llm.markup import (
    ARTICLE,
    BOILERPLATE,
    BOILERPLATE_TAGS,
    HEADING_TAGS,
    MAIN,
    PROSE_TAGS,
    TABLE_TAGS,
    TEXT_TAG,
    Element,
    parse_html,
)
from listenlab.llm.wrappers import (
    Part,
    match_slots,
    from_lists,
    generalize,
    build_wrapper,
    size,
    iter_slots,
    replace_slots,
)
from listenlab.operators.joins import salted_join
from listenlab.sources.filesystem import materialize
from listenlab.validation import require_columns

MAX_BROADCAST_BYTES = 32 << 20
# Wrappers with more parts than this are split into one row per slot.
MAX_WRAPPER_SIZE = 2_000
MIN_TEMPLATE_PAGES = 2
# Template text must appear on at least this fraction of the pages that fill its container.
MIN_TEMPLATE_SHARE = 0.25
MAX_LINK_SHARE = 0.7

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*://|//)?+(?:[^/?#]*@)?([^/?#:\s]+)"
_WRAPPER_SCHEMA = "host string, slot string, wrapper string"
_HOSTS_PER_TASK = 2_000
_SLOTS_PER_TASK = 50_000
_NUM_SALTS = 256
_LEAF_TAGS = PROSE_TAGS | {TEXT_TAG}

_Block = tuple[tuple[Part, ...], str]


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer a JSON-serialized ``wrapper`` for each ``host`` by aligning all of its pages.

    Pages are not shuffled. Each task aligns the pages in its partition, and the partial wrappers
    are merged in two further stages, the first salted so that no single task receives all partial
    wrappers of a large host.

    A wrapper with more than ``MAX_WRAPPER_SIZE`` parts is split into one row per slot, plus a
    marker row with a null ``slot`` and the JSON value ``null`` as its ``wrapper``.
    """
    require_columns(pages, ["url", "html"])

    def align_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page_wrappers = (
            (host, None, build_page_wrapper(_parse_html_bytes(html)))
            for host, html in _iter_rows(batches)
        )
        return _align_by_host(page_wrappers)

    def align_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _align_by_host(
            (host, slot, _deserialize_wrapper(stored))
            for host, slot, stored in _iter_rows(batches)
        )

    pages_with_host = pages.select(_url_host().alias("host"), _html_bytes()).filter(
        col("host").isNotNull()
    )
    wrappers = pages_with_host.mapInArrow(align_pages, _WRAPPER_SCHEMA)
    for num_salts in (_NUM_SALTS, 1):
        salted_df = wrappers.withColumn("salt", spark_partition_id() % num_salts)
        partitioned_df = salted_df.repartition("host", "slot", "salt").drop("salt")
        sorted_df = partitioned_df.sortWithinPartitions("host", "slot")
        wrappers = sorted_df.mapInArrow(align_wrappers, _WRAPPER_SCHEMA)
    return materialize(wrappers)


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return each page's ``page_id``, ``url`` and the article ``text`` extracted from its ``html``.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are separated by a blank line. If ``wrappers`` is omitted, it is inferred from ``pages``.

    Pages that are null, empty or have no article produce empty text. A page without a host uses a
    wrapper built from that page alone. Every input row produces one output row, including duplicates
    and rows with a null id. Other columns are ignored, and empty input returns no rows.
    """
    require_columns(pages, ["page_id", "url", "html"])
    wrappers = infer_wrappers(pages) if wrappers is None else wrappers
    pages_with_host = pages.select(
        "page_id", "url", _url_host().alias("host"), _html_bytes()
    )
    host_wrappers = wrappers.filter(col("slot").isNull()).drop("slot")
    serialized_bytes = F.sum(octet_length(concat("host", "wrapper")))
    is_split = col("wrapper").eqNullSafe("null")
    total_bytes, num_split = host_wrappers.agg(
        serialized_bytes, count_if(is_split)
    ).first()
    if (total_bytes or 0) <= MAX_BROADCAST_BYTES:
        joined_df = pages_with_host.join(broadcast(host_wrappers), "host", "left")
    else:
        joined_df = salted_join(
            pages_with_host, host_wrappers, "host", spread_by="page_id"
        )

    @arrow_udf("string")
    def extract_text_udf(html_docs: pa.Array, stored: pa.Array) -> pa.Array:
        load_wrapper = functools.lru_cache(_HOSTS_PER_TASK)(_deserialize_wrapper)
        pairs = zip(html_docs, stored, strict=True)
        texts = (
            extract_page_text(
                _parse_html_bytes(html.as_py()), load_wrapper(wrapper_json.as_py())
            )
            for html, wrapper_json in pairs
        )
        return pa.array(texts, pa.string())

    columns = "page_id", "url", extract_text_udf("html", "wrapper").alias("text")
    if not num_split:
        return joined_df.select(*columns)
    split_host_texts = _extract_with_slot_wrappers(
        joined_df.filter(is_split).drop("wrapper"), wrappers
    )
    return joined_df.filter(~is_split).select(*columns).unionByName(split_host_texts)


def _extract_with_slot_wrappers(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Extract text from pages whose host wrapper is split into one row per slot."""

    @arrow_udf("array<string>")
    def list_slots_udf(html_docs: pa.Array) -> pa.Array:
        slot_keys = [
            list(dict(iter_slots(build_wrapper(_parse_html_bytes(html.as_py())))))
            for html in html_docs
        ]
        return pa.array(slot_keys, pa.list_(pa.string()))

    @arrow_udf("string")
    def extract_text_udf(html_docs: pa.Array, slot_lists: pa.Array) -> pa.Array:
        texts = []
        for html, slot_rows in zip(html_docs, slot_lists, strict=True):
            page = _parse_html_bytes(html.as_py())
            parts_by_slot = {
                row["slot"]: _deserialize_wrapper(row["wrapper"])
                for row in slot_rows.as_py() or ()
            }
            texts.append(
                extract_page_text(
                    page, replace_slots(build_wrapper(page), parts_by_slot)
                )
            )
        return pa.array(texts, pa.string())

    join_key = concat("slot", "host").alias("key")
    slot_wrappers = wrappers.filter(col("slot").isNotNull()).select(join_key, "wrapper")
    page_json = to_json(struct("page_id", "url", sha2("html", 256).alias("html")))
    pages = pages.withColumn("page", unhex(sha2(page_json, 256)))
    page_slots = pages.select(
        "page", "host", explode_outer(list_slots_udf("html")).alias("slot")
    )
    page_slots = page_slots.select("page", "slot", join_key).dropna()
    grouped_slots = (
        salted_join(page_slots, slot_wrappers, "key", spread_by="page")
        .dropna()
        .groupBy("page")
    )
    slots_by_page = grouped_slots.agg(
        collect_set(struct("slot", "wrapper")).alias("slots")
    )
    joined_df = pages.join(slots_by_page, "page", "left")
    return joined_df.select(
        "page_id", "url", extract_text_udf("html", "slots").alias("text")
    )


def _url_host() -> Column:
    return nullif(regexp_extract(lower("url"), _HOST_PATTERN, 1), lit(""))


def _html_bytes() -> Column:
    return coalesce("html", lit("")).cast("binary").alias("html")


def _parse_html_bytes(html: bytes) -> Element:
    return parse_html(html.decode("utf-8-sig", errors="replace"))


def _deserialize_wrapper(stored: str | None) -> Part | None:
    fields = json.loads(stored or "null")
    return fields and from_lists(fields)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*batch.to_pydict().values(), strict=True)


def _align_by_host(
    rows: Iterable[tuple[str, str | None, Part | None]],
) -> Iterator[pa.RecordBatch]:
    """Merge wrappers by host and slot. Consecutive rows with the same key produce one row.

    A wrapper that exceeds ``MAX_WRAPPER_SIZE`` is split into its slots, as is any wrapper that is
    merged with it later.
    """
    host_wrappers, slot_wrappers = {}, {}

    def flush(buffer: dict) -> pa.RecordBatch:
        column_names = "host", "slot", "wrapper"
        records = [(*key, json.dumps(part)) for key, part in buffer.items()]
        buffer.clear()
        struct_type = pa.struct(dict.fromkeys(column_names, pa.string()))
        return pa.RecordBatch.from_struct_array(pa.array(records, struct_type))

    def merge_slots(
        host: str, slots: Iterable[tuple[str, Part]]
    ) -> Iterator[pa.RecordBatch]:
        for slot, part in slots:
            if (host, slot) in slot_wrappers:
                part = generalize(slot_wrappers[host, slot], part)
            elif len(slot_wrappers) == _SLOTS_PER_TASK:
                yield flush(slot_wrappers)
            slot_wrappers[host, slot] = part

    for host, slot, wrapper in rows:
        if slot:
            yield from merge_slots(host, [(slot, wrapper)])
            continue
        key, is_unsplit = (host, None), bool(wrapper)
        if key in host_wrappers:
            is_unsplit &= bool(host_wrappers[key])
            wrapper = (
                generalize(host_wrappers[key], wrapper)
                if is_unsplit
                else host_wrappers[key] or wrapper
            )
        elif len(host_wrappers) == _HOSTS_PER_TASK:
            yield flush(host_wrappers)
        host_wrappers[key] = (
            wrapper if is_unsplit and size(wrapper) <= MAX_WRAPPER_SIZE else None
        )
        if wrapper and not host_wrappers[key]:
            yield from merge_slots(host, iter_slots(wrapper))
    yield flush(host_wrappers)
    yield flush(slot_wrappers)


def build_page_wrapper(page: Element) -> Part:
    """Build a single-page wrapper tagged with a checksum of the page's content.

    The checksum prevents the content of duplicate pages from being mistaken for template text.
    """
    content = "\n".join(
        text
        for _, text in _filter_content_blocks(
            list(match_slots(build_wrapper(page), page))
        )
    )
    return build_wrapper(page, zlib.crc32(content.encode(errors="replace")))


def extract_page_text(page: Element, wrapper: Part | None = None) -> str:
    """Return the text of the page blocks that fill the wrapper's article slots.

    A wrapper inferred without this page is first generalized to cover it, if necessary.
    """
    try:
        blocks = list(match_slots(wrapper or build_wrapper(page), page))
    except KeyError:
        blocks = list(match_slots(generalize(wrapper, build_wrapper(page)), page))
    blocks = _filter_content_blocks(blocks)
    if wrapper and _are_duplicate_pages(blocks):
        return extract_page_text(page)
    return "\n\n".join(
        text for _, text in _select_article_blocks(_drop_template_text(blocks))
    )


def _filter_content_blocks(blocks: list[_Block]) -> list[_Block]:
    return [
        block for block in _drop_declared_boilerplate(blocks) if not _is_menu(block[0])
    ]


def _are_duplicate_pages(blocks: list[_Block]) -> bool:
    """Return whether the article is constant across pages, so the template cannot be inferred."""
    article_blocks = [
        block for _, group in _group_by_role(blocks, ARTICLE) for block in group
    ]
    return all(_is_constant(path[-1]) for path, _ in article_blocks or blocks)


def _mean_non_link_chars(blocks: Iterable[_Block]) -> float:
    """Return the mean number of non-link characters per page, summed over the blocks' slots."""
    slots = {id(path[-1]): path[-1] for path, _ in blocks}
    return sum((slot.chars - slot.link_chars) / slot.pages for slot in slots.values())


def _has_title(blocks: Iterable[_Block]) -> bool:
    return any(
        path[-2].tag == "h1" and not _is_constant(path[-1]) for path, _ in blocks
    )


def _is_constant(slot: Part) -> bool:
    return (
        slot.literal is not None
        and slot.origin is None
        and slot.pages >= MIN_TEMPLATE_PAGES
    )


def _group_by_role(blocks: list[_Block], role: str) -> list[tuple[Part, list[_Block]]]:
    """Return each part that has the given role, paired with its descendant blocks."""
    groups = {}
    for block in blocks:
        for part in block[0]:
            if part.role == role:
                groups.setdefault(id(part), (part, []))[1].append(block)
    return list(groups.values())


def _drop_declared_boilerplate(blocks: list[_Block]) -> list[_Block]:
    """Drop blocks inside elements that the markup identifies as boilerplate.

    A form or misleadingly named element that encloses the article and most of the text is treated
    as a layout container and kept.
    """
    half_total_chars = _mean_non_link_chars(blocks) / 2

    def is_layout_container(part: Part, descendants: list[_Block]) -> bool:
        if (
            part.tag in BOILERPLATE_TAGS
            or _mean_non_link_chars(descendants) <= half_total_chars
        ):
            return False
        has_all_articles = (
            0
            < len(_group_by_role(descendants, ARTICLE))
            == len(_group_by_role(blocks, ARTICLE))
        )
        return _has_title(descendants) or has_all_articles and not _has_title(blocks)

    boilerplate_groups = _group_by_role(blocks, BOILERPLATE)
    dropped_ids = {
        id(block)
        for part, group in boilerplate_groups
        if not is_layout_container(part, group)
        for block in group
    }
    return [block for block in blocks if id(block) not in dropped_ids]


def _drop_template_text(blocks: list[_Block]) -> list[_Block]:
    """Drop text that is constant across many pages, except plain prose next to variable text."""
    variable_paths = [path for path, _ in blocks if not _is_constant(path[-1])]
    variable_paths.sort(key=lambda path: path[-1].pages)
    # Map each part that contains variable text to the highest page count among its variable slots.
    max_pages_by_part = {
        id(part): path[-1].pages for path in variable_paths for part in path
    }

    def is_template(path: tuple[Part, ...]) -> bool:
        container = next(
            part for part in reversed(path[:-1]) if not _is_plain_prose(part)
        )
        if not _is_constant(path[-1]) or id(container) in max_pages_by_part:
            return False
        ancestor_pages = next(
            (
                max_pages_by_part[id(part)]
                for part in reversed(path)
                if id(part) in max_pages_by_part
            ),
            0,
        )
        return path[-1].pages >= MIN_TEMPLATE_SHARE * ancestor_pages

    return [block for block in blocks if not is_template(block[0])]


def _is_plain_prose(part: Part) -> bool:
    return (
        part.tag in PROSE_TAGS
        and not part.name
        or part.tag in HEADING_TAGS | TABLE_TAGS - {"td"}
    )


def _is_menu(path: tuple[Part, ...]) -> bool:
    is_prose = path[-2].tag in HEADING_TAGS | {"p"} and any(part.role for part in path)
    return not is_prose and path[-1].link_chars > MAX_LINK_SHARE * path[-1].chars


def _select_article_blocks(blocks: list[_Block]) -> list[_Block]:
    """Return the blocks marked up as the article, falling back to the branch with the most text."""
    for role in (MAIN, ARTICLE):
        candidates = [group for _, group in _group_by_role(blocks, role)]
        best = max(
            candidates,
            key=lambda group: (_has_title(group), _mean_non_link_chars(group)),
            default=[],
        )
        if best and (
            role == MAIN
            or _has_title(best)
            or 5 * _mean_non_link_chars(best) >= _mean_non_link_chars(blocks)
        ):
            blocks = best
            if role == ARTICLE:
                return blocks
    return _find_main_branch(blocks, depth=1)


def _find_main_branch(blocks: list[_Block], depth: int) -> list[_Block]:
    """Recursively descend into the container that dominates its siblings and return its blocks."""
    branches = {}
    for block in blocks:
        branches.setdefault(id(block[0][depth]), []).append(block)
    tagged_branches = [
        (branch[0][0][depth].tag, branch) for branch in branches.values()
    ]
    containers = [branch for tag, branch in tagged_branches if tag not in _LEAF_TAGS]
    total_chars = _mean_non_link_chars(blocks)

    title_branch = max(
        (branch for branch in containers if branch[1:] and _has_title(branch)),
        key=_mean_non_link_chars,
        default=[],
    )
    if _mean_non_link_chars(title_branch) > total_chars / (
        4 if len(title_branch) > 2 else 2
    ):
        return _find_main_branch(title_branch, depth + 1)

    largest_branch = max(containers, key=_mean_non_link_chars, default=[])
    prose_blocks = (
        block
        for tag, branch in tagged_branches
        if tag in _LEAF_TAGS - HEADING_TAGS
        for block in branch
    )
    if _mean_non_link_chars(largest_branch) <= total_chars / 2 or not all(
        _is_constant(path[-1]) for path, _ in prose_blocks
    ):
        return blocks
    preceding_blocks = takewhile(lambda block: block is not largest_branch[0], blocks)
    header_blocks = dropwhile(
        lambda block: not _is_article_heading(block, depth), preceding_blocks
    )
    return [*header_blocks, *_find_main_branch(largest_branch, depth + 1)]


def _is_article_heading(block: _Block, depth: int) -> bool:
    """Return whether a block is a title, or a variable heading at the given tree depth."""
    path, _ = block
    return (
        _has_title([block])
        or path[depth].tag in HEADING_TAGS
        and not _is_constant(path[-1])
    )
