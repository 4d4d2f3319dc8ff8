"""Text quality by rules and by robust multivariate outlier detection.

Each document gets counts (words, symbols, repeated lines and passages).  Two
plain rules reject the worst.  The rest are judged within their language and
source: a minimum-covariance-determinant fit finds the centre and spread of the
most regular half of a group, and a document too far from it in Mahalanobis
distance is rejected.  Where a source has too few documents for a fit, its whole
language is the group, and where that has too few, all documents are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adstar.llm.staging import stage

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 8

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
#: Squared distance beyond which a document is rejected: the chi-squared
#: quantile for three dimensions at about one in ten million.
MAX_DISTANCE = 35.0
#: Least standard deviation of each statistic.  Most groups have no symbols or
#: repeats at all in their regular half, which would make any symbol an outlier.
SPREAD_FLOOR = (0.1, 0.1, 0.1)
#: A smaller source is judged by its language, a smaller language by all documents.
MIN_GROUP = 50
MAX_STEPS = 60
#: A fit is settled when its log-determinant moves by no more than this.  The
#: halves are cut at approximate medians, so smaller changes are noise.
TOLERANCE = 0.01


def _without_last(array: str, k: int) -> str:
    return f"slice({array}, 1, greatest(size({array}) - {k}, 0))"


def _without_first(array: str, k: int) -> str:
    return f"slice({array}, {k + 1}, greatest(size({array}) - {k}, 0))"


def _paired(array: str, k: int, value: str) -> str:
    """``value`` over each element a and the one k places later, b."""
    return f"zip_with({_without_last(array, k)}, {_without_first(array, k)}, (a, b) -> {value})"


def text_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words.

    Words are runs without ASCII white space.  n_dup_lines counts lines that
    hold a word and equal an earlier line.  n_repeat_words counts the words
    covered by any window of 8 words that occurs twice or more in the text.  A
    null text has no words.  Columns of these names are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    out = docs.withColumns({
        "_words": F.array_remove(F.split(text, SPACE), ""), "_lines": lines,
        "word_chars": F.length(F.regexp_replace(text, SPACE, "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
    }).withColumns({
        "n_words": F.size("_words").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_one": F.transform("_words", lambda word: F.xxhash64(word)),
    })
    # Hashes of 2, 4 and 8 words in a row, each from two of the former.
    for name, former, step in (("_two", "_one", 1), ("_four", "_two", 2), ("_eight", "_four", 4)):
        out = out.withColumn(name, F.expr(_paired(former, step, "xxhash64(a, b)")))
    repeats = F.size(F.array_distinct("_eight")) < F.size("_eight")
    out = out.withColumn("_sorted", F.when(repeats, F.expr(
        "sort_array(transform(_eight, (h, i) -> struct(h, i)))")))
    out = out.withColumn("_starts", F.expr(
        "sort_array(array_distinct(flatten("
        + _paired("_sorted", 1, "if(a.h = b.h, array(a.i, b.i), cast(array() as array<int>))") + ")))"))
    covered = f"aggregate({_paired('_starts', 1, f'least({WINDOW}, b - a)')}, {WINDOW}L, (n, x) -> n + x)"
    out = out.withColumn("n_repeat_words", F.coalesce(F.expr(covered), F.lit(0)).cast("long"))
    return out.drop("_words", "_lines", "_one", "_two", "_four", "_eight", "_sorted", "_starts")


def base_failed() -> Column:
    """Too few words, or too many of them in repeated passages."""
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))


def statistics() -> list[Column]:
    """The transformed statistics of a document: word length, symbols and
    repetition.  Twenty average words are added to each text, so that a few odd
    words in a short one weigh little."""
    words = F.col("n_words") + 20
    return [F.log((F.col("word_chars") + 100) / words) * 2,
            F.sqrt(F.col("n_symbols") / words),
            F.sqrt((F.col("n_repeat_words") + F.col("n_dup_lines")) / words)]


AXES = ("x", "y", "z")
PAIRS = [(a, b) for i, a in enumerate(AXES) for b in AXES[i:]]


def _fit(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per group: centre, inverse covariance and log-determinant of its rows."""
    moments = rows.groupBy(*keys).agg(*[F.avg(a).alias(f"m{a}") for a in AXES],
                                      *[F.covar_pop(a, b).alias(f"c{a}{b}") for a, b in PAIRS])
    for axis, floor in zip(AXES, SPREAD_FLOOR):
        moments = moments.withColumn(f"c{axis}{axis}", F.col(f"c{axis}{axis}") + floor ** 2)
    xx, xy, xz, yy, yz, zz = (F.col(f"c{a}{b}") for a, b in PAIRS)
    cofactors = [yy * zz - yz * yz, xz * yz - xy * zz, xy * yz - xz * yy,
                 xx * zz - xz * xz, xy * xz - xx * yz, xx * yy - xy * xy]
    moments = moments.withColumn("det", xx * cofactors[0] + xy * cofactors[1] + xz * cofactors[2])
    inverse = [(c / F.col("det")).alias(f"i{a}{b}") for c, (a, b) in zip(cofactors, PAIRS)]
    return moments.select(*keys, *[f"m{a}" for a in AXES], *inverse, F.log("det").alias("log_det"))


def _distance() -> Column:
    """Squared Mahalanobis distance of a row joined with its group's fit."""
    terms = [(1 if a == b else 2) * F.col(f"i{a}{b}") * (F.col(a) - F.col(f"m{a}")) * (F.col(b) - F.col(f"m{b}"))
             for a, b in PAIRS]
    return reduce(lambda s, t: s + t, terms)


def robust_distances(stats: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``distance``, the squared robust distance of each row of ``stats``
    (axes x, y, z) within its group.

    Concentration steps start from the half of the group nearest to its
    medians.  Each step fits the half nearest under the last fit, which lowers
    the determinant, until no group's determinant moves by over ``TOLERANCE``.  Raises if
    that takes more than ``MAX_STEPS``.  ``stats`` is read once a step, so it
    should be cheap to read.  What is known per group is stored, so that its size
    is known and small tables are joined without moving ``stats``.
    """
    medians = stage(stats.groupBy(*keys).agg(*[F.percentile_approx(a, 0.5, 1000).alias(f"m{a}") for a in AXES]),
                    "outlier-medians")
    near = reduce(lambda s, t: s + t, [((F.col(a) - F.col(f"m{a}")) / f) ** 2 for a, f in zip(AXES, SPREAD_FLOOR)])
    measured = stats.join(medians, keys).select(*keys, *AXES, near.alias("distance"))
    last = None
    for _ in range(MAX_STEPS):
        halves = stage(measured.groupBy(*keys).agg(F.percentile_approx("distance", 0.5, 1000).alias("half")),
                       "outlier-halves")
        fit = stage(_fit(measured.join(halves, keys).where("distance <= half"), keys), "outlier-fit")
        if last is not None:
            change = fit.join(last.select(*keys, F.col("log_det").alias("before")), keys).agg(
                F.max(F.abs(F.col("log_det") - F.col("before")))).first()[0]
            if (change or 0.0) <= TOLERANCE:
                return stats.join(fit, keys).withColumn("distance", _distance()).drop(*fit.drop(*keys).columns)
        last = fit
        measured = stats.join(fit, keys).select(*keys, *AXES, _distance().alias("distance"))
    raise RuntimeError(f"the covariance fits still change after {MAX_STEPS} steps")


def _with_fits(passed: DataFrame) -> DataFrame:
    """One row per document and fit that it takes part in, named by ``fit``;
    ``judged`` marks the one fit that decides on the document.

    A fit over a language takes in its large sources too, and one over all
    documents every language.  Word lengths differ between languages, so there
    they are measured from the median of the document's own language.
    """
    sources = passed.groupBy("group_lang", "group_source").agg(F.count(F.lit(1)).alias("n"))
    languages = sources.groupBy("group_lang").agg(F.sum("n").alias("lang_n"), F.min("n").alias("least"))
    usual = passed.groupBy("group_lang").agg(F.percentile_approx("x", 0.5, 1000).alias("usual_x"))
    groups = stage(sources.join(languages, "group_lang").join(usual, "group_lang"), "outlier-groups")
    large, large_lang = F.col("n") >= MIN_GROUP, F.col("lang_n") >= MIN_GROUP
    some_small = not groups.where(~large_lang).isEmpty()

    def fit(level: int, lang: Column, source: Column) -> Column:
        return F.struct(F.lit(level).alias("level"), lang.alias("lang"), source.alias("source"))

    fits = F.array_compact(F.array(
        F.when(large, fit(0, F.col("group_lang"), F.col("group_source"))),
        F.when(large_lang & (F.col("least") < MIN_GROUP), fit(1, F.col("group_lang"), F.lit(""))),
        F.when(F.lit(some_small), fit(2, F.lit(""), F.lit("")))))
    own = F.when(large, 0).when(large_lang, 1).otherwise(2)
    groups = groups.select("group_lang", "group_source", "usual_x", fits.alias("fits"), own.alias("own"))
    return (passed.join(groups, ["group_lang", "group_source"]).withColumn("fit", F.explode("fits"))
            .withColumn("judged", F.col("fit.level") == F.col("own"))
            .withColumn("x", F.when(F.col("fit.level") == 2, F.col("x") - F.col("usual_x")).otherwise(F.col("x")))
            .drop("fits", "own", "usual_x"))


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          source_col: str = "source") -> DataFrame:
    """One row per document: its id, the five counts, ``base_failed`` and
    ``kept``.

    Fits use the documents that pass the plain rules, and each of these is judged
    by one fit.  Null languages and sources form groups of their own.  Other
    columns are ignored.
    """
    renamed = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                          F.coalesce(F.col(lang_col), F.lit("")).alias("group_lang"),
                          F.coalesce(F.col(source_col), F.lit("")).alias("group_source"))
    counted = stage(text_counts(renamed).drop("text")
                    .withColumn("base_failed", base_failed())
                    .withColumns(dict(zip(AXES, statistics()))), "text-counts")
    outputs = ["id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    fitted = (robust_distances(_with_fits(counted.where("not base_failed")), ["fit"]).where("judged")
              .select(*outputs, (F.col("distance") <= MAX_DISTANCE).alias("kept")))
    failed = counted.where("base_failed").select(*outputs, F.lit(False).alias("kept"))
    return fitted.unionByName(failed).withColumnRenamed("id", id_col)
