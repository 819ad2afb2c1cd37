"""Packing of tokenized documents into training sequences of one length.

A document longer than a sequence is first cut into full sequences. What is left
of each document is packed best-fit decreasing: the longest pieces first, each
into the open sequence with the least room that still holds it, found with a
segment tree over remaining capacities.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listwarden.llm.tables import saved

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
FULL_SEQUENCES = 2 ** 62  # numbers of full sequences start here, beyond those of packed groups
END_OF_TEXT = "<|endoftext|>"
PIECE = "struct<start:long,length:long,ids_crc32:long,doc_tokens:long>"
# Runs of white space that the split pattern can't take whole.
BLANK = "[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
LONG_BLANK = re.compile(f"(?<!{BLANK}){BLANK}{{100000,}}")
_ENCODERS: dict[str, Callable[[str], list[int]]] = {}


def encoder(rank_file: str) -> Callable[[str], list[int]]:
    """Text to ids by a file of byte-pair ranks, loaded once per process; the end-of-text mark gets the next free id."""
    if rank_file not in _ENCODERS:
        import tiktoken

        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, lines)}
        coding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})
        whole = tiktoken.Encoding("whole", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})

        def encode(text: str) -> list[int]:
            ids, at = [], 0
            for blank in LONG_BLANK.finditer(text):
                # All of a run but its last character is one word; the last may belong to the next one.
                end = blank.end() - (blank.end() < len(text) and not text.startswith(END_OF_TEXT, blank.end()))
                ids += coding.encode(text[at:blank.start()], allowed_special="all") + whole.encode_ordinary(text[blank.start():end])
                at = end
            return ids + (coding.encode(text[at:], allowed_special="all") if END_OF_TEXT in text else coding.encode_ordinary(text[at:]))

        _ENCODERS[rank_file] = encode
    return _ENCODERS[rank_file]


def cut(ids: list[int], size: int) -> list[tuple[int, int, int, int]]:
    """One document's ids as (start, length, CRC-32 of the ids, ids in all) per piece of at most ``size`` ids."""
    data = np.asarray(ids, dtype="<u4")
    return [(at, len(data[at:at + size]), zlib.crc32(data[at:at + size].tobytes()), len(data))
            for at in range(0, len(data), size)]


def best_fit_decreasing(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, for pieces of 1 to ``size`` ids.

    Leaf r of the segment tree counts the open sequences with r ids of room.
    Equal lengths keep their order, and the sequence opened last is taken first.
    """
    leaves = 1 << size.bit_length()
    tree = [0] * (2 * leaves)
    rooms: list[list[int]] = [[] for _ in range(size + 1)]

    def change(room: int, by: int) -> None:
        node = leaves + room
        while node:
            tree[node] += by
            node >>= 1

    def tightest(length: int) -> int:
        node = leaves + length
        if tree[node]:
            return length
        while node > 1:
            if not node & 1 and tree[node + 1]:
                node += 1
                while node < leaves:
                    node = 2 * node if tree[2 * node] else 2 * node + 1
                return node - leaves
            node >>= 1
        return size

    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    opened = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        room = tightest(length)
        if rooms[room]:
            number = rooms[room].pop()
            change(room, -1)
        else:
            number, opened = opened, opened + 1
        sequence[i], offset[i] = number, size - room
        if room > length:
            rooms[room - length].append(number)
            change(room - length, 1)
    return sequence, offset


def pack_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 1024, end_id: int = 0,
                   rank_file: str | None = None, docs_per_group: int = 50_000) -> DataFrame:
    """Pack every document, closed by ``end_id``, into sequences of at most ``size`` ids.

    Returns one row per piece: the key, ``start`` (the document's ids before it),
    ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit numbers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence. Null or empty
    texts are one ``end_id``. ``rank_file`` defaults to the byte-level vocabulary
    in ``$TOKENIZER_DIR``. Full pieces are sequences of their own. What is left of
    each document, at most one piece, goes to a group of about ``docs_per_group``
    by a hash of key and text checksum; each group is packed by one task, however long the
    documents are, and leaves at most a few sequences with room. Repeated rows are packed as
    often as they occur, and an empty table gives no sequences.
    """
    ranks = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    @F.pandas_udf(f"array<{PIECE}>")
    def pieces(texts: pd.Series) -> pd.Series:
        encode = encoder(ranks)
        names = ("start", "length", "ids_crc32", "doc_tokens")
        return texts.map(lambda t: [dict(zip(names, p)) for p in cut([*(encode(t) if t else ()), end_id], size)])

    kind = docs.schema[key].dataType.simpleString()
    columns = f"_key {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["_key", "start"], kind="stable", ignore_index=True)
        number, offset = best_fit_decreasing(group["length"].to_numpy(), size)
        return group.assign(sequence_id=group["_group"] * 2 ** 32 + number, offset=offset).drop(columns="_group")

    groups = docs.count() // docs_per_group + 1
    cut_up = saved(docs.select(F.col(key).alias("_key"), F.explode(pieces(F.col(text))).alias("_piece"))
                   .select("_key", "_piece.*", F.monotonically_increasing_id().alias("_row")), "pieces")
    full = (cut_up.where(F.col("length") == size)
            .withColumns({"sequence_id": F.col("_row") + FULL_SEQUENCES, "offset": F.lit(0).cast("long")}).drop("_row"))
    dealt = (cut_up.where(F.col("length") < size).drop("_row")
             .withColumn("_group", F.pmod(F.xxhash64("_key", "start", "ids_crc32"), F.lit(groups))))
    return dealt.groupBy("_group").applyInPandas(pack, columns).unionByName(full).withColumnRenamed("_key", key)
