"""Finding credentials in text, and linking the parts that make one up. No Python runs in tasks.

A credential has up to three parts: an identifier, a secret and the endpoint that takes them. Some
patterns are telling enough to be reported wherever they match. A user name, an address or a
random-looking string is harmless on its own, and is reported only if a complementary part stands
close to it in the same scope, which is a paragraph or a section of a configuration file.
"""

import functools
import operator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count_if,
    desc,
    explode,
    floor,
    inline,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from listenlab.llm.corpus import row_key, text_or_empty
from listenlab.sources.filesystem import materialize
from listenlab.validation import require_at_least, require_columns

SECRET = "secret"
IDENTIFIER = "identifier"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class CredentialPattern:
    """A pattern for one ``role``. Its ``value_group`` ends the match and is the part itself."""

    name: str
    role: str
    pattern: str
    strong: bool = False
    value_group: int = 0
    min_length: int = 1


_ASSIGNMENT_OPERATOR = r"""["']? *[:=] *["']?"""
_PORT = r"(?::\d{1,5})?"
_BASE64 = "[A-Za-z0-9+/_-]"

CREDENTIAL_PATTERNS = (
    CredentialPattern(
        "assign",
        SECRET,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR}([A-Za-z0-9+/_.=-]+)",
        strong=True,
        value_group=2,
        min_length=12,
    ),
    CredentialPattern("access", IDENTIFIER, r"AKIA[A-Z0-9]{14,}", strong=True),
    CredentialPattern("hex", SECRET, r"[0-9a-f]{16,}", strong=True),
    CredentialPattern(
        "key",
        SECRET,
        rf"(?<![\w+/.-])(?={_BASE64}{{20}})(?={_BASE64}*\d)(?={_BASE64}*[A-Z])(?={_BASE64}*[a-z])"
        rf"{_BASE64}+={{0,2}}",
    ),
    CredentialPattern(
        "password",
        SECRET,
        rf"""(?i)(?:pass(?:word|wd|phrase)?|pwd|secret){_ASSIGNMENT_OPERATOR}([^\s"',;]{{4,}})""",
        value_group=1,
    ),
    CredentialPattern(
        "url_password", SECRET, r"://[^\s:/@]*:(?!\*+@)([^\s/@]+)(?=@)", value_group=1
    ),
    CredentialPattern(
        "user",
        IDENTIFIER,
        rf"(?i)(?:user(?:_?name)?|login|uid|account(?:_?name|_?s?id)?|(?:client|app|key)_?id)"
        rf"{_ASSIGNMENT_OPERATOR}([\w.@-]+)",
        value_group=1,
    ),
    CredentialPattern(
        "url",
        ENDPOINT,
        rf"(?i)(?<!\w)[a-z][a-z0-9+]{{1,15}}://(?:[^\s/@]*@)?[\w.-]*\w{_PORT}",
    ),
    CredentialPattern(
        "host",
        ENDPOINT,
        rf"(?i)(?:host(?:name)?|server|endpoint){_ASSIGNMENT_OPERATOR}([\w.-]++(?!://){_PORT})",
        value_group=1,
    ),
    CredentialPattern(
        "address", ENDPOINT, rf"(?<![\w./@])\d{{1,3}}(?:\.\d{{1,3}}){{3}}{_PORT}(?!\w)"
    ),
)

_SCOPE_BREAK = CredentialPattern("break", "break", r"\n(?=[ \t\r]*\n|\[[\w .-]+\]|---)")
_BLOCK_CHARS = 512


def scan_secrets(docs: DataFrame, reach: int = 200) -> DataFrame:
    """Add ``secrets``, the credential parts in ``text``, ordered by start and then as ``KINDS``.

    Each kind is matched from the left without overlaps. A part has the ``start``, ``value_start``
    and exclusive ``end`` of its match in code points, its ``kind`` and ``role``, whether it is
    ``strong``, and the roles it is ``linked_to``. A secret and a part of another role are linked
    if at most ``reach`` characters of one scope lie between them. Weak parts are listed only if
    they are linked and do not overlap a strong one.

    A null or empty text has no parts. Every row is kept, also if it is repeated or has no
    ``doc_id``, with all its columns, except that one of the same name is replaced.
    """
    part = struct(
        "start", "rank", "value_start", "end", "kind", "role", "strong", "linked_to"
    )
    in_order = transform(sort_array(collect_list(part)), lambda p: p.dropFields("rank"))
    listed = (
        _find_reportable_parts(docs, reach)
        .groupBy("row")
        .agg(in_order.alias("secrets"))
    )
    others = [
        col("whole")[name].alias(name) for name in docs.columns if name != "secrets"
    ]
    secrets = coalesce("secrets", array()).alias("secrets")
    return _to_keyed_structs(docs).join(listed, "row", "left").select(*others, secrets)


def redact_secrets(docs: DataFrame, reach: int = 200, mask: str = "***") -> DataFrame:
    """Mask the values of the secrets and identifiers that ``scan_secrets`` finds in ``text``.

    Values that overlap or touch share one mask. The time is linear in the length of a text, even
    if it is a list of nothing but secrets. All rows and columns are kept, and a text with nothing
    to mask stays as it is, even if null.
    """
    text = col("whole.text")
    gaps = _compute_unmasked_gaps(
        _find_reportable_parts(docs, reach).filter(col("role") != ENDPOINT)
    )

    def join_gaps(blocks: Column) -> Column:
        kept = transform(
            "gaps", lambda gap: _substring_from_blocks(blocks, gap["start"], gap["end"])
        )
        rest = _substring_from_blocks(
            blocks, col("last_end"), size(blocks) * _BLOCK_CHARS
        )
        return concat_ws(mask, kept, rest)

    # As the argument of a lambda, the blocks are cut once per text and not once per gap.
    blocks = regexp_extract_all(text, lit(f"(?s).{{1,{_BLOCK_CHARS}}}"), 0)
    masked = when(col("gaps").isNotNull(), transform(array(blocks), join_gaps)[0])
    redacted = col("whole").withField("text", masked.otherwise(text)).alias("redacted")
    return (
        _to_keyed_structs(docs)
        .join(gaps, "row", "left")
        .select(redacted)
        .select("redacted.*")
    )


def _compute_unmasked_gaps(parts: DataFrame) -> DataFrame:
    """Per row, the ``gaps`` before each run of values, and the ``last_end`` of any value."""
    in_order = Window.partitionBy("row").orderBy("value_start", "end")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    reached = col("reached")
    value_start = col("value_start")
    gap = struct(coalesce(reached, lit(0)).alias("start"), value_start.alias("end"))
    gaps = collect_list(when(reached.isNull() | (reached < value_start), gap))
    return (
        parts.withColumn("reached", F.max("end").over(earlier))
        .groupBy("row")
        .agg(sort_array(gaps).alias("gaps"), F.max("end").alias("last_end"))
    )


def _substring_from_blocks(blocks: Column, start: Column, end: Column) -> Column:
    """A substring of a text that is given in blocks, which spares counting from its beginning."""
    first, last = (floor(place / _BLOCK_CHARS).cast("int") for place in (start, end))
    around = array_join(F.slice(blocks, first + 1, last - first + 1), "")
    return substr(around, start % _BLOCK_CHARS + 1, end - start)


def _to_keyed_structs(docs: DataFrame) -> DataFrame:
    """Each row as the struct ``whole``, beside its key."""
    return docs.select(row_key().alias("row"), struct("*").alias("whole"))


def _find_reportable_parts(docs: DataFrame, reach: int) -> DataFrame:
    """The parts that are strong or linked, each with the key of its ``row``."""
    require_columns(docs, ["doc_id", "text"])
    require_at_least("reach", reach, 1)
    parts = _link_nearby_parts(
        materialize(_assign_scopes(_extract_matches(docs))), reach
    )
    return parts.filter(col("strong") | (size("linked_to") > 0))


def _extract_matches(docs: DataFrame) -> DataFrame:
    """Per match, only the lengths of itself, of its value and of the text since the one before."""
    text = col("text")

    def lengths(pieces: Column) -> Column:
        return transform(pieces, lambda piece: length(piece))

    def matches_of(rank: int, kind: CredentialPattern) -> Column:
        pattern = lit(kind.pattern)
        matches = arrays_zip(
            lengths(split(text, pattern)).alias("gap"),
            lengths(regexp_extract_all(text, pattern, 0)).alias("length"),
            lengths(regexp_extract_all(text, pattern, kind.value_group)).alias("value"),
        )
        return struct(
            lit(rank).alias("rank"),
            when(text.rlike(kind.pattern), matches).alias("matches"),
        )

    # Nothing is reported in a text without a secret or a strong part, so others need not be sought.
    telling = (
        text.rlike(kind.pattern)
        for kind in CREDENTIAL_PATTERNS
        if kind.strong or kind.role == SECRET
    )
    by_kind = (
        matches_of(rank, kind)
        for rank, kind in enumerate([*CREDENTIAL_PATTERNS, _SCOPE_BREAK])
    )
    return (
        docs.select(row_key().alias("row"), text_or_empty().alias("text"))
        .filter(functools.reduce(operator.or_, telling))
        .select("row", inline(array(*by_kind)))
        .select("row", "rank", posexplode("matches").alias("number", "match"))
        .select("row", "rank", "number", "match.*")
        .filter(col("length").isNotNull())
    )


def _assign_scopes(matches: DataFrame) -> DataFrame:
    """The matches that are long enough, with their places and the number of their ``scope``."""

    def of_kind(field: str) -> Column:
        return lit(
            [getattr(kind, field) for kind in [*CREDENTIAL_PATTERNS, _SCOPE_BREAK]]
        )[col("rank")]

    same_kind = Window.partitionBy("row", "rank").orderBy("number")
    so_far = Window.partitionBy("row").orderBy("start", "rank")
    placed = (
        matches.repartition("row")
        .distinct()
        .withColumn("end", F.sum(col("gap") + col("length")).over(same_kind))
        .filter(col("value") >= of_kind("min_length"))
        .select(
            "row",
            "rank",
            (col("end") - col("length")).alias("start"),
            (col("end") - col("value")).alias("value_start"),
            "end",
            of_kind("name").alias("kind"),
            of_kind("role").alias("role"),
            of_kind("strong").alias("strong"),
        )
    )
    is_break = col("kind") == _SCOPE_BREAK.name
    from_here = Window.partitionBy("row").orderBy(desc("start"))
    strong_until = F.max(when(col("strong"), col("end"))).over(so_far)
    strong_from = F.min(when(col("strong"), col("start"))).over(from_here)
    overlaps = ((col("start") < strong_until) | (col("end") > strong_from)).eqNullSafe(
        True
    )
    return (
        placed.withColumns(
            {"scope": count_if(is_break).over(so_far), "overlaps": overlaps}
        )
        .filter(~is_break & (col("strong") | ~col("overlaps")))
        .drop("overlaps")
    )


def _link_nearby_parts(parts: DataFrame, reach: int) -> DataFrame:
    """Add ``linked_to`` by an interval join, as an equi-join on bins of ``reach`` characters.

    The parts of one role in a bin are merged first. A part's surroundings are wider than a bin, so
    they meet the merged stretch just if they meet one of its parts, and no pairs are ever listed.
    """

    def bins(margin: int) -> Column:
        first = (col("start") - margin) / reach
        last = (col("end") + margin) / reach
        return explode(sequence(floor(first), floor(last)))

    place = ["row", "scope", "bin"]
    stretches = (
        parts.withColumn("bin", bins(0))
        .groupBy(*place, col("role").alias("other"))
        .agg(F.min("start").alias("first"), F.max("end").alias("last"))
    )
    is_near = (col("first") <= col("end") + reach) & (
        col("last") >= col("start") - reach
    )
    complements = (col("role") == SECRET) != (col("other") == SECRET)
    linked_to = sort_array(collect_set(when(is_near & complements, col("other"))))
    return (
        parts.withColumn("bin", bins(reach))
        .join(stretches, place)
        .groupBy(*parts.columns)
        .agg(linked_to.alias("linked_to"))
    )
