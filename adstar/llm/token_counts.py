"""Token counts without moving any text.

The tokenizer never joins pieces across the start of a space, so a text's length
in tokens is the sum over its pre-tokens.  Workers look these up in two tiers: a
table of frequent pre-tokens, sent to every worker, and a cache of
their own, filled by running the tokenizer on what the table misses.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Pre-tokens in the shared table.
TABLE_SIZE = 50_000
#: Texts that the table is drawn from.
SAMPLED_TEXTS = 20_000
#: Distinct pre-tokens that one task counts before it drops the rarest.
COUNTED = 400_000
#: Entries and characters per entry of a worker's cache, about 100 MB.
CACHE_SIZE = 600_000
CACHED_LENGTH = 64

META = "▁"  # the tokenizer's own sign for a space
SPACE_RUN = re.compile(f"(?<=[^ ]) ")


def pre_tokens(text: str) -> list[str]:
    """Split before each run of spaces and drop the first space of a run, which
    the tokenizer puts back."""
    if META in text:
        text = text.replace(META, " ")
    if "  " in text or text[:1] == " ":
        return SPACE_RUN.split(text)
    return text.split(" ") if text else []


class TokenLengths(dict):
    """Pre-token to number of tokens: the shared table, then the worker's
    cache, then the tokenizer."""

    def __init__(self, model: bytes, table: dict[str, int]):
        super().__init__(table)
        self.encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.cache: dict[str, int] = {}

    def __missing__(self, word: str) -> int:
        length = self.cache.get(word)
        if length is None:
            length = len(self.encoder.encode(word)) if word else 1
            if len(word) <= CACHED_LENGTH:
                if len(self.cache) >= CACHE_SIZE:
                    self.cache.clear()
                self.cache[word] = length
        return length

    def count(self, text: str | None) -> int:
        return sum(map(self.__getitem__, pre_tokens(text or "")))


def frequent_pre_tokens(docs: DataFrame, text_col: str = "text", size: int = TABLE_SIZE,
                        sampled: int = SAMPLED_TEXTS) -> list[str]:
    """Frequent pre-tokens, from a random sample of about ``sampled`` texts.

    Tasks count where they read, and the driver merges their short lists, so no
    pre-token is shuffled.  The table only saves time: a pre-token that it lacks is
    encoded.  Null and empty texts have none.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(word for word in pre_tokens(text) if len(word) <= CACHED_LENGTH)
                if len(counts) > 2 * COUNTED:
                    counts = Counter(dict(counts.most_common(COUNTED)))
        top = [(word, n) for word, n in counts.most_common(size) if n > 1]
        yield pd.DataFrame(top, columns=["word", "n"])

    share = min(1.0, sampled / max(1, docs.count()))
    texts = docs.sample(share, seed=1).select(F.col(text_col).alias("text")).where("text != ''")
    total: Counter[str] = Counter()
    for word, n in texts.mapInPandas(count, "word string, n long").collect():
        total[word] += n
        if len(total) > 2 * COUNTED:
            total = Counter(dict(total.most_common(COUNTED)))
    return [word for word, _ in total.most_common(size)]


def token_counter(spark: SparkSession, model_path: str, frequent: list[str]):
    """Function from a text column to its number of tokens, without added
    special tokens; null and empty texts have none."""
    with open(model_path, "rb") as handle:
        model = handle.read()
    encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
    lengths = {word: len(ids) for word, ids in zip(frequent, encoder.encode(frequent, num_threads=1)) if word}
    shared = spark.sparkContext.broadcast((model, lengths))

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tiers = TokenLengths(*shared.value)
        for texts in batches:
            yield texts.map(tiers.count).astype("int64")

    def tokens(text: Column) -> Column:
        return count(text)

    return tokens
