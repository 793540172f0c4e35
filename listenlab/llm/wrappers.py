"""Wrapper induction: infer a site template as a union-free regex over tags and text slots.

Following Crescenzi, Mecca and Merialdo, "RoadRunner" (2001), a wrapper is initialized from one
page and aligned with the next. A text mismatch turns a literal into a slot. On a tag mismatch, a
span present on only one side becomes optional, and a recurring span becomes a repeated group.
Wrappers are aligned with each other in the same way, so a site can be split across many tasks.

Each element signature (tag, name, role) occurs at most once per sequence. Matching is therefore
unambiguous and needs no backtracking, and a wrapper grows with the variety of a site's markup
rather than with the size of the site.
"""

import functools
import hashlib
import zlib
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from listenlab.llm.markup import TEXT_TAG, Element

GROUP_TAG = "#group"


class Part(NamedTuple):
    """A wrapper node: an element with child ``parts``, a group of elements, or a text slot.

    A text slot tracks the number of ``pages`` that filled it and its total ``chars`` and
    ``link_chars``. ``literal`` is the text's checksum if it was identical on all those pages.
    ``origin`` is the page content checksum, if one was provided and all those pages share it.
    """

    tag: str
    name: str = ""
    role: str = ""
    parts: tuple["Part", ...] = ()
    optional: bool = False
    repeated: bool = False
    pages: int = 0
    chars: int = 0
    link_chars: int = 0
    literal: int | None = None
    origin: int | None = None


def from_lists(fields: list) -> Part:
    """Deserialize a wrapper from its nested-list JSON representation."""
    return Part(*fields[:3], tuple(map(from_lists, fields[3])), *fields[4:])


def size(part: Part) -> int:
    """Count the elements and text slots in a wrapper. Alignment never decreases this count."""
    return (part.tag != GROUP_TAG) + sum(map(size, part.parts))


def expression(part: Part) -> str:
    """Render a wrapper as a regular expression over tags and ``#text``."""
    pattern = "".join(map(expression, part.parts))
    if part.tag == TEXT_TAG:
        pattern = TEXT_TAG
    elif part.tag != GROUP_TAG:
        pattern = (
            f"<{' '.join(filter(None, _part_signature(part)))}>{pattern}</{part.tag}>"
        )
    quantifier = [["", "+"], ["?", "*"]][part.optional][part.repeated]
    return f"({pattern}){quantifier}" if quantifier else pattern


def build_wrapper(element: Element, origin: int | None = None) -> Part:
    """Build a wrapper from a single page, collapsing recurring siblings into repeated parts."""
    if element.tag == TEXT_TAG:
        checksum = zlib.crc32(element.text.encode(errors="replace"))
        chars = len(element.text)
        link_chars = element.link_chars
        return Part(
            TEXT_TAG,
            pages=1,
            chars=chars,
            link_chars=link_chars,
            literal=checksum,
            origin=origin,
        )
    children = [build_wrapper(child, origin) for child in element.children]
    last_index = {_part_signature(child): index for index, child in enumerate(children)}
    parts, start, end = [], 0, 0
    for index, child in enumerate(children):
        end = max(end, last_index[_part_signature(child)])
        if index == end:
            parts.append(
                child
                if start == end
                else _build_repeated_part(children[start : end + 1], True)
            )
            start = end + 1
    return Part(element.tag, element.name, element.role, tuple(parts))


def generalize(a: Part, b: Part, same_page: bool = False) -> Part:
    """Merge two wrappers with the same signature into one that matches anything either does."""
    if same_page and a.tag == TEXT_TAG:
        pages, literal = 1, a.literal + b.literal
    else:
        pages = a.pages + b.pages
        literal = a.literal if a.literal == b.literal else None
    return Part(
        *_part_signature(a),
        tuple(_align(a.parts, b.parts, same_page)),
        a.optional or b.optional,
        a.repeated or b.repeated,
        pages,
        a.chars + b.chars,
        a.link_chars + b.link_chars,
        literal,
        a.origin if a.origin == b.origin else None,
    )


def match_slots(
    wrapper: Part, element: Element
) -> Iterator[tuple[tuple[Part, ...], str]]:
    """Yield a page's texts in document order, each with the path of parts leading to its slot.

    Raises ``KeyError`` if an element has no matching part in the wrapper.
    """
    if element.tag == TEXT_TAG:
        yield (wrapper,), element.text
    parts_by_signature = {
        _part_signature(member): member for member in _flatten_groups(wrapper.parts)
    }
    for child in element.children:
        for path, text in match_slots(
            parts_by_signature[_part_signature(child)], child
        ):
            yield (wrapper, *path), text


def iter_slots(wrapper: Part, address: str = "") -> Iterator[tuple[str, Part]]:
    """Yield each text slot with its address, a hash of the signatures along its path."""
    if wrapper.tag == TEXT_TAG:
        yield address, wrapper
    for member in _flatten_groups(wrapper.parts):
        yield from iter_slots(member, _child_address(address, member))


def replace_slots(
    wrapper: Part, replacements: Mapping[str, Part], address: str = ""
) -> Part:
    """Return a copy of the wrapper with text slots replaced by address from ``replacements``."""
    if wrapper.tag == TEXT_TAG:
        return replacements.get(address, wrapper)
    parts = (
        replace_slots(part, replacements, _child_address(address, part))
        for part in wrapper.parts
    )
    return wrapper._replace(parts=tuple(parts))


def _child_address(address: str, part: Part) -> str:
    if part.tag == GROUP_TAG:
        return address
    return hashlib.blake2b(
        " ".join([address, *_part_signature(part)]).encode(), digest_size=12
    ).hexdigest()


def _part_signature(part: Part | Element) -> tuple[str, str, str]:
    return part.tag, part.name, part.role


def _flatten_groups(parts: Sequence[Part]) -> list[Part]:
    return [
        member
        for part in parts
        for member in (part.parts if part.tag == GROUP_TAG else (part,))
    ]


def _part_signatures(parts: Sequence[Part]) -> set[tuple[str, str, str]]:
    return set(map(_part_signature, _flatten_groups(parts)))


def _align(
    left: Sequence[Part], right: Sequence[Part], same_page: bool
) -> Iterator[Part]:
    """Align two sequences, resolving each mismatch into an optional or a repeated part."""
    while left and right:
        if left[0].tag != GROUP_TAG and _part_signature(left[0]) == _part_signature(
            right[0]
        ):
            part, i, j = generalize(left[0], right[0], same_page), 1, 1
        elif _part_signatures(left[:1]).isdisjoint(_part_signatures(right)):
            part, i, j = left[0]._replace(optional=True), 1, 0
        elif _part_signatures(right[:1]).isdisjoint(_part_signatures(left)):
            part, i, j = right[0]._replace(optional=True), 0, 1
        else:
            i, j = _find_mismatch_end(left, right)
            part = _build_repeated_part([*left[:i], *right[:j]], same_page)
        yield part
        left, right = left[i:], right[j:]
    yield from (part._replace(optional=True) for part in (*left, *right))


def _find_mismatch_end(left: Sequence[Part], right: Sequence[Part]) -> tuple[int, int]:
    """Return the lengths of the shortest prefixes whose signatures don't recur in either suffix."""
    i = j = 1
    while True:
        signatures = _part_signatures([*left[:i], *right[:j]])
        if not signatures.isdisjoint(_part_signatures(left[i:])):
            i += 1
        elif not signatures.isdisjoint(_part_signatures(right[j:])):
            j += 1
        else:
            return i, j


def _build_repeated_part(parts: Sequence[Part], same_page: bool) -> Part:
    """Collapse a span into one repeated part.

    Group members are optional unless every repetition contains all of them in the same order.
    """
    members, by_signature = _flatten_groups(parts), {}
    for member in members:
        by_signature.setdefault(_part_signature(member), []).append(member)
    merge = functools.partial(generalize, same_page=same_page)
    body = [
        functools.reduce(merge, occurrences) for occurrences in by_signature.values()
    ]
    if len(body) == 1:
        return body[0]._replace(repeated=True)
    if list(map(_part_signature, members)) != list(by_signature) * (
        len(members) // len(body)
    ):
        body = [member._replace(optional=True) for member in body]
    return Part(
        GROUP_TAG,
        parts=tuple(body),
        optional=any(p.optional for p in parts),
        repeated=True,
    )
