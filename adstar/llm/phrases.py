"""Word phrases that occur together more often than their parts suggest.

Counting follows the stripes pattern: every prefix keys an associative counter of
the words that follow it.  Tasks build stripes from whole arrays of word numbers,
and stripes of equal prefixes are merged element by element.  One merged stripe
gives a prefix's total, its extensions and the most frequent extension of each.

Phrases grow word by word.  A longer one is only counted where the shorter ones
inside it are frequent enough, since it cannot be more frequent than they are.  A
filter of fixed size tells tasks which those are; where it errs, a phrase is
counted in vain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adstar.llm.bitmaps import gather_bitmap
from adstar.llm.staging import stage

#: Occurrences that make a phrase a candidate.
MIN_COUNT = 10
MAX_WORDS = 3
#: A phrase goes if one longer candidate around it has this share of its occurrences.
SUBSUMED_PERCENT = 50
#: The score is this many times the product of the shares of both parts.
SCALE = 1_000_000

#: Text that a task splits into words at once, in bytes.
BLOCK = 4 << 20
#: Words and distinct extensions that a task holds before it hands its stripes on.
HELD_WORDS, HELD_ENTRIES = 1 << 20, 2 << 20
#: A stripe that may grow longer is merged in several segments.
SEGMENT = 1_000_000
#: Bits of the filter; its words pass through the driver, 4 MB at most.
FILTER_BITS = 1 << 24

STRIPE = "lang string, prefix string, next array<string>, n array<long>"
MERGED = "lang string, prefix string, total long, extensions array<struct<next:string,n:long>>, slots array<int>"
#: Lower case for A to Z, one blank, and a full stop for everything that ends a piece.
FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz .........")


class WordNumbers(dict):
    """Numbers of the words of one language.  All languages of a task share
    ``known``, so equal words of two languages have two numbers; 0 ends a piece."""

    def __init__(self, lang: str, known: list[tuple[str, bytes]]):
        super().__init__({b".": 0})
        self.lang, self.known = lang, known

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self.known)
        self.known.append((self.lang, word))
        return number


def word_hash(lang: str, word: bytes) -> int:
    return xxhash.xxh64_intdigest(word, xxhash.xxh32_intdigest(lang))


def pair_slots(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Places in the filter of pairs of words, given by their hashes."""
    mixed = (first * np.uint64(0x9E3779B97F4A7C15) ^ second) * np.uint64(0xC2B2AE3D27D4EB4F)
    return (mixed >> np.uint64(64 - FILTER_BITS.bit_length() + 1)).astype(np.int64)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with their counts added up."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    return keys[starts], np.add.reduceat(counts, starts) if len(keys) else counts


def _pieces(lang_texts: Iterator[tuple[str, bytes]]) -> Iterator[tuple[str, list[bytes]]]:
    """Words of folded texts in blocks of one language, each piece followed by a
    full stop.  Blocks end where a piece ends."""
    waiting: dict[str, list[bytes]] = {}
    size: dict[str, int] = {}
    for lang, text in lang_texts:
        folded, start = text.translate(FOLD) + b".", 0
        while len(folded) - start > BLOCK:
            end = folded.index(b".", start + BLOCK - 1) + 1
            yield lang, folded[start:end].replace(b".", b" . ").split()
            start = end
        waiting.setdefault(lang, []).append(folded[start:])
        size[lang] = size.get(lang, 0) + len(folded) - start
        if size[lang] > BLOCK or len(waiting) > 1000:
            for key in list(waiting) if len(waiting) > 1000 else [lang]:
                yield key, b"".join(waiting.pop(key)).replace(b".", b" . ").split()
                del size[key]
    for lang, texts in waiting.items():
        yield lang, b"".join(texts).replace(b".", b" . ").split()


class Stripes:
    """What follows each prefix of ``size`` words, counted by one task."""

    def __init__(self, size: int, frequent: Broadcast | None):
        self.size, self.frequent = size, frequent
        self.clear()

    def clear(self) -> None:
        self.known: list[tuple[str, bytes]] = [("", b"")]
        self.hashes = np.zeros(1, np.uint64)
        self.numbers: dict[str, WordNumbers] = {}
        self.keys, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, lang: str, words: list[bytes]) -> None:
        numbers = self.numbers.setdefault(lang, WordNumbers(lang, self.known))
        row = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
        columns = [row[k:len(row) - self.size + k] for k in range(self.size + 1)]
        inside = np.logical_and.reduce([c > 0 for c in columns[:-1]])
        if self.frequent is not None:
            new = [word_hash(*word) for word in self.known[len(self.hashes):]]
            self.hashes = np.concatenate([self.hashes, np.array(new, np.uint64)])
            slots = pair_slots(self.hashes[row[:-1]], self.hashes[row[1:]])
            often = (self.frequent.value[slots >> 5] >> (slots & 31)) & 1 == 1
            inside &= columns[-1] > 0
            for k in range(self.size):
                inside &= often[k:len(often) - self.size + 1 + k]
        key = np.zeros(inside.sum(), np.int64)
        for column in columns:
            key = key << 21 | column[inside]
        own = _summed(key, np.ones(len(key), np.int64))
        self.keys, self.counts = _summed(np.r_[self.keys, own[0]], np.r_[self.counts, own[1]])

    def is_full(self) -> bool:
        return len(self.known) > HELD_WORDS or len(self.keys) > HELD_ENTRIES

    def batches(self, rows: int = 50_000) -> Iterator[pa.RecordBatch]:
        """One row per prefix."""
        words = pa.array([w for _, w in self.known], pa.binary()).cast(pa.string())
        langs = pa.array([lang for lang, _ in self.known]).dictionary_encode()
        prefixes = self.keys >> 21
        starts = np.flatnonzero(np.r_[True, prefixes[1:] != prefixes[:-1]]) if len(prefixes) else prefixes
        for first in range(0, len(starts), rows):
            own = starts[first:first + rows]
            end = starts[first + rows] if first + rows < len(starts) else len(prefixes)
            offsets = pa.array(np.r_[own, end] - own[0], pa.int32())
            following = words.take(pa.array(self.keys[own[0]:end] & 0x1FFFFF))
            parts = [prefixes[own] >> 21 * k & 0x1FFFFF for k in reversed(range(self.size))]
            prefix = pc.binary_join_element_wise(*[words.take(pa.array(p)) for p in parts], " ")
            yield pa.RecordBatch.from_arrays(
                [langs.take(pa.array(parts[0])).cast(pa.string()), prefix, pa.ListArray.from_arrays(offsets, following),
                 pa.ListArray.from_arrays(offsets, pa.array(self.counts[own[0]:end]))], ["lang", "prefix", "next", "n"])


def count_stripes(texts: DataFrame, size: int, frequent: Broadcast | None = None) -> DataFrame:
    """Stripes of prefixes of ``size`` words, from the columns lang and text;
    several rows may hold parts of one stripe.  In stripes of one word, an empty
    next word stands for the end of a piece."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((lang, text) for batch in batches for lang, text in
                zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()))
        stripes = Stripes(size, frequent)
        for lang, words in _pieces(rows):
            for start in range(0, len(words), HELD_WORDS // 2):
                # A phrase that starts in one part may end in the next.
                stripes.add(lang, words[start:start + HELD_WORDS // 2 + size])
                if stripes.is_full():
                    yield from stripes.batches()
                    stripes.clear()
        yield from stripes.batches()

    return texts.select("lang", "text").mapInArrow(count, STRIPE)


def merge_stripes(stripes: DataFrame, least: int) -> DataFrame:
    """Stripes of equal prefixes merged element by element: the total of each, and
    its extensions that occur at least ``least`` times.

    The stripe of a frequent word can be of any length.  Where it may exceed
    ``SEGMENT`` entries, these travel singly to several segments; totals are then
    sums over the rows of a prefix.
    """
    long = stage(stripes.groupBy("lang", "prefix").agg(F.sum(F.size("next")).alias("entries"))
                 .where(F.col("entries") > SEGMENT), "long-stripes")
    segments = F.floor(F.col("entries") / SEGMENT) + 1
    singly = F.transform(F.arrays_zip("next", "n"), lambda e: F.struct(
        F.pmod(F.xxhash64(e["next"]), segments).alias("segment"), F.array(e["next"]).alias("next"), F.array(e["n"]).alias("n")))
    whole = F.array(F.struct(F.lit(0).cast("long").alias("segment"), "next", "n"))
    dealt = (stripes.join(long, ["lang", "prefix"], "left")
             .select("lang", "prefix", F.explode(F.when(F.col("entries").isNull(), whole).otherwise(singly)).alias("part"))
             .select("lang", "prefix", "part.*"))
    keys = ["lang", "prefix", "segment"]

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            runs = _runs(held)
            last = int(np.searchsorted(runs, runs[-1]))  # the last prefix may go on
            if last:
                yield _merged(held.slice(0, last), runs[:last], least)
                held = held.slice(last)
            elif pc.sum(pc.list_value_length(held["next"])).as_py() > 4 * SEGMENT:
                held = _joined(held)
        if held is not None and len(held):
            yield _merged(held, _runs(held), least)

    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(merge, MERGED)


def _runs(table: pa.Table) -> np.ndarray:
    """Number of the stripe that each row belongs to; equal ones are neighbours."""
    changes = np.zeros(len(table), bool)
    for name in ("lang", "prefix", "segment"):
        column = table[name].combine_chunks()
        changes[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
    return np.cumsum(changes)


def _elements(table: pa.Table, runs: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct next words, then per merged entry: its stripe, word and count."""
    following, n = table["next"].combine_chunks(), table["n"].combine_chunks()
    encoded = following.flatten().dictionary_encode()
    rows = pc.list_parent_indices(following).to_numpy()
    keys, counts = _summed(runs[rows] << 32 | encoded.indices.to_numpy().astype(np.int64), n.flatten().to_numpy())
    return encoded.dictionary, keys >> 32, keys & 0xFFFFFFFF, counts


def _joined(table: pa.Table) -> pa.Table:
    """The rows of a single stripe as one row."""
    words, _, number, counts = _elements(table, np.zeros(len(table), np.int64))
    ends = pa.array([0, len(counts)], pa.int32())
    lists = {"next": pa.ListArray.from_arrays(ends, words.take(pa.array(number))), "n": pa.ListArray.from_arrays(ends, pa.array(counts))}
    first = table.slice(0, 1)
    return pa.table([lists.get(f.name, first[f.name]) for f in table.schema], schema=table.schema)


def _merged(table: pa.Table, runs: np.ndarray, least: int) -> pa.RecordBatch:
    words, stripe, number, counts = _elements(table, runs)
    firsts = np.flatnonzero(np.r_[True, stripe[1:] != stripe[:-1]])
    totals = np.add.reduceat(counts, firsts)
    is_word = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
    kept = (counts >= least) & is_word[number]
    heads = table.select(["lang", "prefix"]).take(pa.array(np.searchsorted(runs, stripe[firsts])))
    lengths = np.add.reduceat(kept.astype(np.int64), firsts)
    offsets = pa.array(np.r_[0, np.cumsum(lengths)], pa.int32())
    following, owner = words.take(pa.array(number[kept])), np.repeat(np.arange(len(firsts)), lengths)
    lang, prefix = heads["lang"].to_pylist(), heads["prefix"].to_pylist()
    own = np.array([word_hash(lang[i], prefix[i].rsplit(" ", 1)[-1].encode()) for i in owner], np.uint64)
    theirs = np.array([word_hash(lang[i], w.encode()) for i, w in zip(owner, following.to_pylist())], np.uint64)
    extensions = pa.StructArray.from_arrays([following, pa.array(counts[kept])], ["next", "n"])
    return pa.RecordBatch.from_arrays(
        [heads["lang"].combine_chunks(), heads["prefix"].combine_chunks(), pa.array(totals),
         pa.ListArray.from_arrays(offsets, extensions),
         pa.ListArray.from_arrays(offsets, pa.array(pair_slots(own, theirs).astype(np.int32)))],
        ["lang", "prefix", "total", "extensions", "slots"])


def phrase_counts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", max_words: int = MAX_WORDS,
                  min_count: int = MIN_COUNT) -> tuple[DataFrame, DataFrame]:
    """Occurrences of words (lang, word, f) and of phrases of 2 to ``max_words``
    words (lang, words, f) that occur ``min_count`` times at least."""
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text")).where("text != ''")
    words = phrases = frequent = None
    for size in range(1, max_words):
        stripes = stage(count_stripes(texts, size, frequent), "stripes")
        merged = stage(merge_stripes(stripes, min_count), "merged-stripes")
        if words is None:
            words = merged.groupBy("lang", F.col("prefix").alias("word")).agg(F.sum("total").alias("f"))
            bitmap = gather_bitmap(merged.select(F.explode("slots").alias("slot")), FILTER_BITS)
            frequent = docs.sparkSession.sparkContext.broadcast(bitmap)
        longer = merged.select("lang", "prefix", F.explode("extensions").alias("e")).select(
            "lang", F.concat(F.split("prefix", " "), F.array("e.next")).alias("words"), F.col("e.n").alias("f"))
        phrases = longer if phrases is None else phrases.union(longer)
    return words, phrases


def _part(words: Column, start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(docs: DataFrame, top: int = 2000, text_col: str = "text", lang_col: str = "lang",
                 max_words: int = MAX_WORDS, min_count: int = MIN_COUNT, percent: int = SUBSUMED_PERCENT) -> DataFrame:
    """The ``top`` phrases of every language: lang, rank, phrase, a (occurrences),
    l and r (those of its parts), n (words of the language) and score.

    Words are runs without blanks, A to Z in lower case; no phrase crosses
    punctuation or a line end.  A phrase is cut where its parts suggest it most,
    and scores a * a / (l * r) in millionths there.  Phrases that mostly occur
    inside a longer one are left out.  Null and empty texts hold no words, and
    repeated rows count as often as they occur; a null language is ``und``.
    """
    words, phrases = phrase_counts(docs, text_col, lang_col, max_words, min_count)
    words = stage(words, "words")
    found = stage(phrases.withColumn("phrase", F.array_join("words", " ")), "phrases")
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    known = words.where(F.col("f") >= min_count).select("lang", F.col("word").alias("part"), "f").union(
        found.select("lang", "phrase", "f"))

    length = F.size("words")
    cuts = found.select("lang", "phrase", "words", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), length - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _part(F.col("words"), 1, F.col("k")).alias("first"),
                       _part(F.col("words"), F.col("k") + 1, length).alias("rest"))
    cuts = (cuts.join(known.select("lang", F.col("part").alias("first"), F.col("f").alias("l")), ["lang", "first"])
            .join(known.select("lang", F.col("part").alias("rest"), F.col("f").alias("r")), ["lang", "rest"]))
    # Decimals, since these products can exceed 64 bits.
    score = F.expr(f"({SCALE} * (cast(a as decimal(16,0)) * cast(a as decimal(16,0)))) "
                   "div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    scored = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    # Each candidate names the shorter phrases inside it.
    inner = found.where(length > 2).select("lang", "f", "words", F.explode(F.sequence(F.lit(2), length - 1)).alias("m")).select(
        "lang", "f", "words", "m", F.explode(F.sequence(F.lit(1), length - F.col("m") + 1)).alias("start"))
    around = inner.groupBy("lang", _part(F.col("words"), F.col("start"), F.col("m")).alias("phrase")).agg(F.max("f").alias("longer"))
    kept = (scored.join(around, ["lang", "phrase"], "left")
            .where(F.coalesce(100 * F.col("longer") < percent * F.col("a"), F.lit(True))))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
