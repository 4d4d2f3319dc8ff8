"""Benchmark questions in a corpus, also where their numbers, names or units
were changed.

Texts become templates: every number, name and unit turns into a placeholder of
its type.  Windows of template words are joined by hash.  Each hit proposes a
shift between a question and a text.  Hits at neighbouring shifts are chained, since
a value of more or fewer words moves the rest, and the question is compared once,
word by word, with the stretch of text that its chain covers: most words must agree,
and the replaced values must correspond to those of the question.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adstar.llm.staging import stage

WINDOW = 5
#: Share of a question's words that must stand in the text at their places.
MIN_COVERAGE = 0.6
#: Shifts up to this many words apart belong to one copy of a question.
MAX_DRIFT = 8
#: Question windows are sent to every executor up to this size in memory; a larger
#: set is joined by shuffling.
MAX_BROADCAST_BYTES = 200 << 20
#: Memory of a window besides its item's id.
WINDOW_BYTES = 64

NUMBER, UNIT, NAME = "\u0001", "\u0002", "\u0003"
#: Stands between the words of one name.
JOINT = "\u0004"
UNITS = ("mm cm m km in ft yd mi mg g kg t lb oz ml cl l gal s min h hr hrs hours minutes seconds days weeks "
         "months years percent dollars euros pounds usd eur gbp kb mb gb tb w kw v hz mph kmh").split()


def _spaced(text: Column) -> Column:
    """One token per number and name: no separators inside, no unit attached."""
    joined = F.regexp_replace(text, r"[.,](?<=[0-9].)(?=[0-9])", "")
    apart = F.regexp_replace(joined, r"([0-9])(?=\p{L})", "$1 ")
    return F.regexp_replace(apart, r" (?=\p{Lu})(?<=[\p{Ll}\p{N},;:] \p{Lu}[\p{L}\p{M}]{0,40} )", JOINT)


def value_words(text: Column) -> Column:
    """Lower-case words and numbers of a text."""
    return F.array_remove(F.split(F.lower(_spaced(text)), rf"[^\p{{L}}\p{{M}}\p{{N}}{JOINT}]+"), "")


def template_words(text: Column) -> Column:
    """As ``value_words``, place by place, with placeholders for numbers, for
    the units after them, and for names: capitalised words inside a sentence,
    several in a row being one name."""
    names = F.regexp_replace(_spaced(text), rf"\p{{Lu}}(?<=[\p{{Ll}}\p{{N}},;:] \p{{Lu}})[\p{{L}}\p{{M}}{JOINT}]*", NAME)
    numbers = F.regexp_replace(F.lower(names), r"\p{N}+", NUMBER)
    units = F.regexp_replace(numbers, rf"(?<={NUMBER} )(?:{'|'.join(UNITS)})(?![\p{{L}}\p{{M}}])", UNIT)
    return F.array_remove(F.split(units, rf"[^\p{{L}}\p{{M}}{NUMBER}{UNIT}{NAME}]+"), "")


def _windows(frame: DataFrame) -> DataFrame:
    """Replace ``template`` by one row per window: its place and hash."""
    places = F.expr(f"if(size(template) < {WINDOW}, cast(array() as array<int>), "
                    f"sequence(0, size(template) - {WINDOW}))")
    hashes = F.transform(places, lambda i: F.xxhash64(F.slice("template", i + 1, WINDOW)))
    others = [c for c in frame.columns if c != "template"]
    return frame.select(*others, F.posexplode(hashes).alias("place", "hash"))


#: A question's words that agree with the stretch of text, each looked up under the
#: shift whose windows are nearest to it among those under which it agrees.
AGREEING = f"""
    filter(transform(sequence(0, size(item_template) - 1), j -> struct(
        item_template[j] as type, item_words[j] as ours, j as j,
        array_min(transform(filter(near, n -> get(template, j + n.shift - start) = item_template[j]),
            n -> struct(greatest(n.first - j, j - n.last - {WINDOW - 1}, 0) as gap, n.shift as shift))).shift as shift)),
        word -> word.shift is not null)"""
#: What stands in place of each value of the question.
VALUES = f"""
    array_distinct(transform(filter(agreeing, w -> w.type in ('{NUMBER}', '{UNIT}', '{NAME}')),
        w -> struct(w.type as type, get(words, w.j + w.shift - start) as theirs, w.ours as ours)))"""


def _consistent(values: Column) -> Column:
    """Whether values of a question correspond to those of a text.  A name stands
    for one person, so names correspond one to one.  Equal numbers may become
    different ones and the other way round, but not most of them."""
    def distinct(own: Column, side: str) -> Column:
        return F.size(F.array_distinct(F.transform(own, lambda v: F.struct(v["type"], v[side]))))

    names, others = F.filter(values, lambda v: v["type"] == NAME), F.filter(values, lambda v: v["type"] != NAME)
    fewer = F.least(distinct(others, "ours"), distinct(others, "theirs"))
    return ((F.size(names) == distinct(names, "ours")) & (F.size(names) == distinct(names, "theirs"))
            & (F.size(others) <= 2 * fewer))


def _chains(texts: DataFrame, questions: DataFrame) -> DataFrame:
    """Per text and question, the cells of neighbouring shifts under which windows
    agree: text_key, item and ``cells`` of (cell, near).

    A cell spans two runs of ``MAX_DRIFT`` shifts and overlaps the next by one, so
    hits of one copy share a cell.
    """
    item_windows = stage(questions.select("item", F.col("item_template").alias("template")).transform(_windows)
                         .withColumnRenamed("place", "item_place"), "question-windows")
    size = F.coalesce(F.octet_length(F.col("item").cast("string")), F.lit(0)) + WINDOW_BYTES
    if (item_windows.agg(F.sum(size)).first()[0] or 0) <= MAX_BROADCAST_BYTES:
        item_windows = F.broadcast(item_windows)
    text_windows = texts.select("text_key", template_words(F.col("text")).alias("template")).transform(_windows)
    shifts = (text_windows.join(item_windows, "hash")
              .groupBy("text_key", "item", (F.col("place") - F.col("item_place")).alias("shift"))
              .agg(F.min("item_place").alias("first"), F.max("item_place").alias("last")))
    own = F.floor(F.col("shift") / MAX_DRIFT).cast("int")
    return (shifts.select("text_key", "item", F.explode(F.array(own, own + 1)).alias("cell"),
                          F.struct("shift", "first", "last").alias("hit"))
            .groupBy("text_key", "item", "cell").agg(F.collect_list("hit").alias("near"))
            .groupBy("text_key", "item").agg(F.collect_list(F.struct("cell", "near")).alias("cells")))


def leaked_texts(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                 item_text_col: str = "text", min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """Distinct texts that hold a question of ``benchmark``: ``text_key`` (MD5 of
    the text), ``item`` and ``coverage``, the share of its words found in place.

    Texts and questions are indexed at every word, so five template words in a
    row always meet.
    """
    item_text = F.col(item_text_col)
    questions = stage(benchmark.select(F.col(item_col).alias("item"), template_words(item_text).alias("item_template"),
                                       value_words(item_text).alias("item_words")).distinct(), "questions")
    texts = docs.select(F.col(text_col).alias("text"), F.md5(text_col).alias("text_key"))
    chains = stage(_chains(texts, questions), "question-chains")
    # Few texts have hits.  The others are dropped where they are read, not moved to the join.
    hit = chains.select(F.xxhash64("text_key").alias("hit")).distinct()
    if hit.count() * WINDOW_BYTES <= MAX_BROADCAST_BYTES:
        texts = texts.join(F.broadcast(hit), F.xxhash64("text_key") == F.col("hit"), "left_semi")
    # Exploded, so that the words are split once a text and not once a word compared.
    split = F.struct(template_words(F.col("text")).alias("template"), value_words(F.col("text")).alias("words"))
    stretch = F.expr(f"""transform(cells, c -> struct(c.near as near, greatest((c.cell - 1) * {MAX_DRIFT}, 0) as start,
        slice(split.template, greatest((c.cell - 1) * {MAX_DRIFT}, 0) + 1, size(item_template) + {2 * MAX_DRIFT}) as template,
        slice(split.words, greatest((c.cell - 1) * {MAX_DRIFT}, 0) + 1, size(item_template) + {2 * MAX_DRIFT}) as words))""")
    compared = (texts.join(chains, "text_key").join(questions, "item")
                .select("text_key", "item", "item_template", "item_words", "cells", F.explode(F.array(split)).alias("split"))
                .select("text_key", "item", "item_template", "item_words", F.explode(stretch).alias("stretch"))
                .select("text_key", "item", "item_template", "item_words", "stretch.*")
                .withColumn("agreeing", F.expr(AGREEING)).withColumn("values", F.expr(VALUES)))
    return (compared.where(_consistent(F.col("values")))
            .withColumn("coverage", F.size("agreeing") / F.size("item_template"))
            .where(F.col("coverage") >= min_coverage)
            .groupBy("text_key", "item").agg(F.max("coverage").alias("coverage")))


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """Documents that hold a question of ``benchmark``: the document's id, the
    item's id and ``coverage``, the share of its words found in place.

    Questions of fewer than five words, null and empty texts are never found.  An
    id and item are listed once, however often they meet.  Other columns are
    ignored.
    """
    leaked = leaked_texts(docs, benchmark, text_col, item_col, item_text_col, min_coverage)
    return (docs.select(F.col(id_col).alias("id"), F.md5(text_col).alias("text_key")).join(leaked, "text_key")
            .groupBy("id", "item").agg(F.max("coverage").alias("coverage"))
            .select(F.col("id").alias(id_col), F.col("item").alias(item_col), "coverage"))
