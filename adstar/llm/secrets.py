"""Secrets in text: single credentials, and weak parts that only matter
together.

A key assignment, an access identifier or a long hexadecimal run is reported
wherever it stands.  A user name, an unlabelled token or an address is not: it
is a part of a credential, and is reported only where a complementary part
stands within the same scope and one of the two is a secret.  That is an interval
join of the parts of a text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adstar.llm.staging import stage

#: Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "identifier", "secret", "endpoint")
BASE_KINDS = KINDS[:3]
#: What a span of each kind contributes to a credential.
ROLES = {"assign": "secret", "access": "identifier", "hex": "secret",
         "identifier": "identifier", "secret": "secret", "endpoint": "endpoint"}
#: Parts belong together if at most this many characters stand between them.
SCOPE = 200

ASSIGN = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
          r"""([A-Za-z0-9+/_.=-]+)""")
#: Pattern, the group whose length counts, and its least length.
PATTERNS = {
    "assign": (ASSIGN, 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
    "identifier": (r"(?i)\b(?:user|user_?name|login|account|client_?id|key_?id)[\"']?\x20*[:=]\x20*[\"']?"
                   r"([A-Za-z0-9@._-]+)", 1, 3),
    "secret": (r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{20,}", 0, 20),
    "endpoint": (r"(?i)\b[a-z][a-z0-9+.-]*://[^\x00-\x20\"'<>]+", 0, 8),
}
#: Where the kind of character changes inside an unbroken piece, other than to lower
#: case.  Random tokens change at nearly every second character; words, file names,
#: paths and slugs do so once a word at most.
CHANGE = r"(?<=[a-z])[A-Z0-9]|(?<=[A-Z])[0-9]|(?<=[0-9])[A-Za-z]"
#: Up to the next slash, hyphen or underscore of a URL.
URL_PIECE = r"""((?:\b[A-Za-z][A-Za-z0-9+.-]*://|\G(?!\A))[^\x00-\x20"'<>/_-]*)[/_-]"""
SPAN = "struct<start:int,rank:int,end:int>"


def find_spans(text: Column, kind: str) -> Column:
    """All matches of a kind in order: array of (start, rank of the kind, end),
    in code points, the end exclusive.

    The text between the matches gives their places: a match starts where the
    lengths of all earlier gaps and matches end.
    """
    pattern, group, least = PATTERNS[kind]
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    matches = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length)
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    if kind == "secret":
        values = F.transform(values, lambda v: F.when(4 * F.regexp_count(v, F.lit(CHANGE)) > F.length(v), v).otherwise(""))
    values = F.transform(values, F.length)
    rank = F.lit(KINDS.index(kind))

    def add(state: Column, item: Column) -> Column:
        start = state["position"] + item["gap"]
        end = start + item["length"]
        span = F.struct(start.alias("start"), rank.alias("rank"), end.alias("end"))
        spans = F.when(item["value"] >= least, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("position"), spans.alias("spans"))

    none = F.array().cast(f"array<{SPAN}>")
    items = F.filter(F.arrays_zip(gaps.alias("gap"), matches.alias("length"), values.alias("value")),
                     lambda item: item["length"].isNotNull())
    found = F.aggregate(items, F.struct(F.lit(0).alias("position"), none.alias("spans")), add,
                        lambda state: state["spans"])
    return F.when(text.rlike(pattern), found).otherwise(none)


def scan(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``base`` (spans of the kinds reported anywhere) and ``weak`` (parts
    not yet linked) to ``docs``.  A null text has none.

    Paths and titles are no secrets, since their characters are not mixed as those
    of random tokens are.  In a URL, slashes, hyphens and underscores also separate
    words.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    split_urls = F.when(text.contains("://"), F.regexp_replace(text, URL_PIECE, "$1.")).otherwise(text)
    return docs.withColumns({
        "base": F.sort_array(F.concat(*[find_spans(text, k) for k in BASE_KINDS])),
        "weak": F.sort_array(F.concat(*[find_spans(split_urls if k == "secret" else text, k) for k in KINDS[3:]]))})


def link(scanned: DataFrame, keys: list[str], scope: int = SCOPE) -> DataFrame:
    """``keys`` and ``linked``: the weak spans that have a part of another role
    within ``scope`` characters, where one of both is a secret.

    Parts meet by text and by stretch of ``scope`` characters.  Each is entered
    under every stretch that it covers, so a pair is compared only where it is
    near.  A weak part that overlaps a base span is the same secret and is left
    out, and so is an unlabelled token that is the value of an identifier.
    """
    role = F.create_map(*[F.lit(x) for k, kind in enumerate(KINDS) for x in (k, ROLES[kind])])
    parts = (scanned.where(F.size("weak") > 0)
             .select(*keys, F.explode(F.concat("base", "weak")).alias("part"))
             .withColumn("role", role[F.col("part.rank")]))

    def entered(frame: DataFrame) -> DataFrame:
        return frame.withColumn("stretch", F.explode(F.expr(f"sequence(part.start div {scope}, part.end div {scope})")))

    def others(frame: DataFrame) -> DataFrame:
        near = F.expr(f"sequence((part.start - {scope}) div {scope}, (part.end + {scope}) div {scope})")
        return frame.select(*[F.col(k).alias(f"other_{k}") for k in keys], F.col("part").alias("other"),
                            F.col("role").alias("other_role"), F.explode(near).alias("near"))

    same_text = [F.col(k).eqNullSafe(F.col(f"other_{k}")) for k in keys]
    meets = [*same_text, F.col("stretch") == F.col("near")]
    weak, other_base = F.col("part.rank") >= len(BASE_KINDS), F.col("other.rank") < len(BASE_KINDS)
    gap = F.greatest(F.col("part.start") - F.col("other.end"), F.col("other.start") - F.col("part.end"))
    named = (F.col("part.rank") == KINDS.index("secret")) & (F.col("other.rank") == KINDS.index("identifier"))
    covered = (entered(parts.where(weak)).join(others(parts), [*meets, gap < 0, other_base | named], "left_semi")
               .select(*[F.col(k).alias(f"other_{k}") for k in keys], F.col("part").alias("other")))
    parts = parts.join(covered, [*same_text, F.col("part") == F.col("other")], "left_anti")
    complements = (F.col("role") != F.col("other_role")) & ((F.col("role") == "secret") | (F.col("other_role") == "secret"))
    linked = entered(parts.where(weak)).join(others(parts), [*meets, gap.between(0, scope), complements], "left_semi")
    return linked.groupBy(*keys).agg(F.collect_set("part").alias("linked"))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``text_key`` (MD5 of the text), ``base``
    spans and all ``spans``, the linked weak parts included.

    Repeated rows give repeated results; null and empty texts have no spans.
    Other columns are ignored.
    """
    keys = [id_col, "text_key"]
    rows = docs.select(F.col(id_col), F.col(text_col).alias("_text"), F.md5(text_col).alias("text_key"))
    scanned = stage(scan(rows, "_text").drop("_text"), "secret-spans")
    linked = link(scanned, keys).withColumnsRenamed({k: f"linked_{k}" for k in keys})
    joined = scanned.join(linked, [F.col(k).eqNullSafe(F.col(f"linked_{k}")) for k in keys], "left")
    weak = F.coalesce("linked", F.array().cast(f"array<{SPAN}>"))
    return joined.select(*keys, "base", F.sort_array(F.concat("base", weak)).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["rank"]), s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column, mark: str = "<secret>") -> Column:
    """``text`` with every span replaced by ``mark``; spans that overlap or
    touch become one mark."""
    def add(state: Column, span: Column) -> Column:
        fresh = span["start"] > state["position"]
        gap = F.substring(text, state["position"] + 1, span["start"] - state["position"])
        piece = F.when(fresh, F.concat(gap, F.lit(mark))).when(
            state["position"] == 0, F.lit(mark)).otherwise(F.lit(""))
        return F.struct(F.greatest(state["position"], span["end"]).alias("position"),
                        F.concat(state["done"], piece).alias("done"))

    start = F.struct(F.lit(0).alias("position"), F.lit("").alias("done"))
    return F.aggregate(spans, start, add, lambda s: F.concat(
        s["done"], F.substring(text, s["position"] + 1, F.length(text))))
