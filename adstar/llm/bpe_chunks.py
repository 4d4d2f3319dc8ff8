"""Byte-pair encoding that encodes passages shared by documents once.

A rolling hash cuts texts into chunks at places that depend on the content only,
so equal passages give equal chunks wherever they stand.  The distinct chunks of
texts that share any are encoded once each, and the texts are put together from
the results.  Other texts are encoded where they are read.

A chunk's own encoding is only right away from its ends.  Joining two chunks
therefore encodes the stretch around the join anew, out to the nearest point on
either side where every encoding has to agree with it: the tokenizer always
splits between a visible character and a space or line break after it.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import tiktoken
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adstar.llm.bitmaps import gather_bitmap
from adstar.llm.staging import stage

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A chunk ends where this many low bits of the rolling hash are 0: every 1,024
#: bytes on average.
CUT_BITS = 10
#: The filter that tells which texts share chunks has 16 bits or more for each of
#: them, up to this many (64 MB).  A text that it takes for a sharing one only
#: goes the longer way.
MAX_FILTER_BITS = 1 << 29
#: Texts whose ids a worker holds at a time.
ROWS_AT_ONCE = 64
#: Chunks that a worker encodes at a time.
CHUNKS_AT_ONCE = 1024
#: White space of this length is cut out before the tokenizer's pattern runs, which
#: goes back over such a run character by character and fails on very long ones.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")
FIRST_SURE = re.compile(r"(?<=\S)(?=[ \n])")
LAST_SURE = re.compile(r"(?s).*(?<=\S)(?=[ \n])")
#: A random value for each byte; the rolling hash is built from them.
GEAR = np.random.default_rng(7).integers(0, 1 << 32, 256, dtype=np.uint32)


class Part(NamedTuple):
    """A chunk: text up to its first sure split, ids up to its last, the rest.
    Without a sure split all of its text is ``head``."""
    head: str
    ids: list[int]
    tail: str
    open: bool


class Codec:
    """Encoder of a byte-level vocabulary kept as a tokenizers JSON file."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in visible]
        to_byte = {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}
        special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.special = tuple(special)
        ranks = {bytes(map(to_byte.__getitem__, token)): i
                 for token, i in parsed["model"]["vocab"].items() if token not in special}
        self.encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        #: The narrowest integers that hold every id; ids are shuffled as such.
        self.stored_id = np.min_scalar_type(self.encoding.max_token_value)

    def encode(self, text: str) -> list[int]:
        """Ids of a text.  A run of white space is a piece of its own, but for its
        last character where more text follows."""
        ids, start = [], 0
        for run in LONG_SPACE.finditer(text):
            end = run.end()
            if end < len(text) and not text.startswith(self.special, end):
                end -= 1
            ids += self.encoding.encode(text[start:run.start()], allowed_special="all")
            ids += self.encoding._encode_single_piece(text[run.start():end])
            start = end
        return ids + self.encoding.encode(text[start:], allowed_special="all")

    def decode(self, ids: list[int]) -> str:
        return self.encoding.decode(ids)

    def part(self, chunk: str) -> Part:
        first = FIRST_SURE.search(chunk)
        if first is None:
            return Part(chunk, [], "", True)
        last = LAST_SURE.match(chunk).end()
        return Part(chunk[:first.start()], self.encode(chunk[first.start():last]), chunk[last:], False)

    def join(self, parts: list[Part]) -> list[int]:
        """Ids of the whole text, every join encoded anew."""
        ids: list[int] = []
        pending: list[str] = []
        for part in parts:
            pending.append(part.head)
            if not part.open:
                ids += self.encode("".join(pending))
                ids += part.ids
                pending = [part.tail]
        return ids + self.encode("".join(pending))


def cut(text: str) -> list[str]:
    """Content-defined chunks; joined they give the text."""
    data = text.encode("utf-8", "surrogatepass")
    octets = np.frombuffer(data, np.uint8)
    rolling = GEAR[octets]
    for width in (1, 2, 4, 8, 16):  # each step doubles the bytes a hash covers, to 32
        shifted = rolling.copy()
        shifted[width:] += rolling[:-width] << np.uint32(width)
        rolling = shifted
    ends = np.flatnonzero((rolling >> np.uint32(32 - CUT_BITS)) == 0) + 1
    ends = ends[ends < len(data)]
    ends = ends[(octets[ends] & 0xC0) != 0x80]  # not inside a character
    bounds = [0, *ends.tolist(), len(data)]
    return [data[a:b].decode("utf-8", "surrogatepass") for a, b in zip(bounds, bounds[1:])]


def text_key(text: Column) -> Column:
    """What equal texts share: 16 bytes; a null text equals an empty one."""
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def filter_size(sharing: int) -> int:
    """Bits of the filter for a number of sharing texts, a power of two."""
    return min(1 << max(10, (16 * sharing).bit_length()), MAX_FILTER_BITS)


def encode_texts(texts: DataFrame, vocabulary_path: str, text_col: str = "text") -> DataFrame:
    """Encode every distinct text and decode it again.

    Returns ``text_key``, ``ids`` and ``decoded``, one row per distinct text;
    join it to the documents by ``text_key(text)``.  Special tokens written in a
    text are encoded as such, none are added.  Null and empty texts have no ids.
    ``texts`` is read three times, so it should be a stored table.
    """
    spark = texts.sparkSession
    with open(vocabulary_path, encoding="utf-8") as handle:
        definition = spark.sparkContext.broadcast(handle.read())
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = texts.select(text.alias("text"), text_key(text).alias("text_key"))

    def name_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(key, place, xxhash.xxh3_128_digest(chunk.encode("utf-8", "surrogatepass")))
                    for text, key in batch.itertuples(index=False) for place, chunk in enumerate(cut(text))]
            yield pd.DataFrame(rows, columns=["text_key", "place", "chunk"])

    named = stage(keyed.mapInPandas(name_chunks, "text_key binary, place int, chunk binary"), "chunk-names")
    repeated = named.groupBy("chunk").count().where("count > 1")
    sharers = stage(named.join(repeated, "chunk", "left_semi").select("text_key").distinct(), "sharing-texts")
    bits = filter_size(sharers.count())
    slot = F.pmod(F.xxhash64("text_key"), F.lit(bits)).cast("int").alias("slot")
    slots = sharers.select(slot).distinct()
    sharing = spark.sparkContext.broadcast(gather_bitmap(slots, bits))
    keyed = keyed.select("*", slot)

    def is_sharing(slot: int) -> bool:
        return bool(sharing.value[slot >> 5] >> (slot & 31) & 1)

    def encode_alone(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = Codec(definition.value)
        for batch in batches:
            batch = batch[[not is_sharing(slot) for slot in batch["slot"]]]
            for start in range(0, len(batch), ROWS_AT_ONCE):
                rows = batch[start:start + ROWS_AT_ONCE]
                ids = [codec.encode(text) for text in rows["text"]]
                yield pd.DataFrame({"text_key": rows["text_key"].tolist(), "ids": ids,
                                    "decoded": list(map(codec.decode, ids))})

    def chunk_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            chunks = {chunk for text, _, slot in batch.itertuples(index=False) if is_sharing(slot)
                      for chunk in cut(text)}
            yield pd.DataFrame([(xxhash.xxh3_128_digest(c.encode("utf-8", "surrogatepass")), c) for c in chunks],
                               columns=["chunk", "content"])

    def encode_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = Codec(definition.value)
        for batch in batches:
            for start in range(0, len(batch), CHUNKS_AT_ONCE):
                rows = batch[start:start + CHUNKS_AT_ONCE]
                parts = pd.DataFrame(map(codec.part, rows["content"]), columns=Part._fields)
                packed = [np.array(ids, codec.stored_id).tobytes() for ids in parts["ids"]]
                yield parts.assign(ids=packed, chunk=rows["chunk"].tolist())

    def join_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = Codec(definition.value)
        current, parts = None, []

        def joined() -> pd.DataFrame:
            ids = codec.join(parts)
            return pd.DataFrame({"text_key": [current], "ids": [ids], "decoded": [codec.decode(ids)]})

        for batch in batches:
            for key, head, ids, tail, is_open in batch.itertuples(index=False):
                if key != current:
                    if parts:
                        yield joined()
                    current, parts = key, []
                parts.append(Part(head, np.frombuffer(ids, codec.stored_id).tolist(), tail, is_open))
        if parts:
            yield joined()

    result = "text_key binary, ids array<int>, decoded string"
    alone = keyed.mapInPandas(encode_alone, result)
    # Equal chunks of one task merge before the shuffle, so a passage that stands
    # in many texts is sent once per task.
    distinct = keyed.mapInPandas(chunk_texts, "chunk binary, content string").dropDuplicates(["chunk"])
    encoded = distinct.mapInPandas(encode_chunks, "head string, ids binary, tail string, open boolean, chunk binary")
    places = (named.select("*", slot).join(slots, "slot", "left_semi")
              .select("text_key", "place", "chunk").distinct())
    parts = (places.join(encoded, "chunk").repartition("text_key").sortWithinPartitions("text_key", "place")
             .select("text_key", *Part._fields))
    return alone.union(parts.mapInPandas(join_chunks, result))
