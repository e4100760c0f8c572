"""Byte-level BPE encoding and decoding from a file of merge ranks.

A text is split by a pattern, and each piece's bytes are merged pair by pair,
lowest rank first, leftmost among equals. To find the next merge, each rank in
use has a bucket of positions in a linked list of parts, and two levels
of bitmaps tell which buckets hold something, so the lowest rank is a
find-first-set on each level. Merging a pair leaves its neighbours' old entries
in their buckets; they are recognised as stale when they come up and skipped. A
piece of ``n`` bytes therefore takes time in proportion to ``n`` times a small
logarithm, however long it is. Many pieces share one list and its buckets, so
short ones cost no more than their merges.
"""

from __future__ import annotations

import base64
import os
from collections import defaultdict
from collections.abc import Iterable
from functools import lru_cache
from itertools import accumulate, chain, islice, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmkit.llm.corpus import read_table, text_or_empty

#: Splits text for the rank files: contractions, words, numbers, other signs, blanks.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A Python worker that remembers the ids of more distinct pieces than this starts afresh.
REMEMBERED_PIECES = 250_000

#: Longer pieces are not remembered.
REMEMBERED_LENGTH = 64

#: New pieces are merged once there are so many.
MERGED_TOGETHER = 2_000

#: Ranks that share a word of the lower bitmap, as a power of two.
LEAF_BITS = 8
LEAF_MASK = (1 << LEAF_BITS) - 1


class ByteBpe:
    """Encoder and decoder for a vocabulary given as ``{bytes: rank}``."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.pieces = {rank: piece for piece, rank in ranks.items()}
        self._split = regex.compile(pattern).findall
        self.last_batch: tuple[pa.Array, pa.ListArray] | None = None
        self._known: defaultdict[str, list[int]] = defaultdict(list)

    @staticmethod
    def from_lines(lines: bytes) -> ByteBpe:
        """From a rank file's content: one base64 piece and its rank on each line."""
        pairs = (line.split() for line in lines.splitlines() if line)
        return ByteBpe({base64.b64decode(piece): int(rank) for piece, rank in pairs})

    def merge(self, pieces: list[bytes]) -> list[list[int]]:
        """Ids of each of several pieces of split text, merged side by side in one list of parts."""
        joined, rank_of = b"".join(pieces), self.ranks.get
        n = len(joined)
        ids: list[int | None] = [self.ranks[joined[i : i + 1]] for i in range(n)]  # of each part, at its start
        pair = [rank_of(joined[i : i + 2]) for i in range(n)]  # each part's rank with the next
        after = list(range(1, n + 2))  # of each part, where the next one starts
        before = list(range(-1, n))
        bounds = [0, *accumulate(map(len, pieces))]
        opens = bytearray(n + 1)  # 1 where a piece starts, which no merge reaches across
        for end in bounds:
            opens[end] = 1
            pair[end - 1 : end] = [None] * (end > 0)
        for k, piece in enumerate(pieces):
            if (whole := rank_of(piece)) is not None:
                start, end = bounds[k : k + 2]
                ids[start:end] = [whole] + [None] * (end - start - 1)
                pair[start:end] = [None] * (end - start)

        buckets: dict[int, list[int]] = {}
        leaves: dict[int, int] = {}
        root, renewed = 0, range(n)
        while True:
            for i in renewed:
                rank = pair[i]
                if rank in buckets:
                    buckets[rank].append(i)
                elif rank is not None:
                    buckets[rank] = [i]
                    leaf = rank >> LEAF_BITS
                    leaves[leaf] = leaves.get(leaf, 0) | 1 << (rank & LEAF_MASK)
                    root |= 1 << leaf
            if not root:
                break
            leaf = (root & -root).bit_length() - 1
            bits = leaves[leaf]
            rank = leaf << LEAF_BITS | (bits & -bits).bit_length() - 1
            leaves[leaf] = bits = bits & bits - 1
            if not bits:
                root &= root - 1
            bucket = buckets.pop(rank)
            if len(bucket) > 1:
                bucket.sort()
            renewed, waits = [], 0
            for i in bucket:
                if pair[i] != rank:
                    continue  # stale: one of the pair's parts has been merged since
                if i < waits:
                    renewed.append(i)
                    continue
                gone = after[i]
                after[i] = end = after[gone]
                ids[i] = rank
                ids[gone] = pair[gone] = right_rank = left_rank = None
                if not opens[end]:
                    before[end] = i
                    right_rank = rank_of(joined[i : after[end]])
                    if right_rank is not None:
                        renewed.append(i)
                pair[i] = right_rank
                if not opens[i]:
                    left = before[i]
                    pair[left] = left_rank = rank_of(joined[left:end])
                    if left_rank is not None:
                        renewed.append(left)
                if right_rank is not None and right_rank < rank or left_rank is not None and left_rank < rank:
                    waits = opens.index(1, i + 1)  # a merge of lower rank has come up in this piece and goes first
        return [[x for x in ids[a:b] if x is not None] for a, b in pairwise(bounds)]

    def encode(self, text: str) -> list[int]:
        """Ids of one text."""
        return self.encode_all([text])[0].tolist()

    def encode_all(self, texts: Iterable[str]) -> list[np.ndarray]:
        """Ids of each text. Pieces not known yet are merged together for several texts."""
        known, found = self._known, []
        waiting: list[list[list[int]]] = []  # of each text, the ids of its pieces, empty where they are new
        before = len(known)

        def finish() -> None:
            new = list(islice(reversed(known), len(known) - before))
            for piece, ids in zip(new, self.merge([piece.encode() for piece in new])):
                known[piece] += ids
            found.extend(np.fromiter(chain.from_iterable(pieces), np.int32) for pieces in waiting)
            waiting.clear()
            for piece in new:
                if len(piece) > REMEMBERED_LENGTH:
                    del known[piece]
            if len(known) >= REMEMBERED_PIECES:
                known.clear()

        for text in texts:
            waiting.append(list(map(known.__getitem__, self._split(text))))
            if len(known) - before >= MERGED_TOGETHER:
                finish()
                before = len(known)
        finish()
        return found

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.pieces.__getitem__, ids))


@lru_cache(maxsize=1)
def worker_bpe(rank_lines: bytes) -> ByteBpe:
    """The encoder of this process, which later tasks find with the pieces it has learnt."""
    return ByteBpe.from_lines(rank_lines)


def ids_of(texts: pa.Array, bpe: ByteBpe) -> pa.ListArray:
    """Ids of a batch of texts. Those of the last batch are kept: Spark asks anew for each use of the ids."""
    if bpe.last_batch is None or not bpe.last_batch[0].equals(texts):
        bpe.last_batch = None
        found = bpe.encode_all(text.as_py() for text in texts)
        ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
        bpe.last_batch = texts, pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *found]))
    return bpe.last_batch[1]


def encode_documents(docs: DataFrame, rank_lines: bytes) -> DataFrame:
    """``docs`` with its texts' token ids as ``ids`` (an array), in place of any such column.

    A null text counts as empty and has no ids. All rows and other columns stay.
    """

    def encode(texts: pa.Array) -> pa.Array:
        return ids_of(texts, worker_bpe(rank_lines))

    return docs.withColumn("ids", F.arrow_udf(encode, "array<int>")(text_or_empty()))


def decode_ids(rank_lines: bytes, column: str = "ids") -> Column:
    """The bytes that an array of token ids stands for."""

    def decode(ids: pa.Array) -> pa.Array:
        decode_text, values = worker_bpe(rank_lines).decode, ids.values.to_numpy()
        return pa.array((decode_text(values[a:b].tolist()) for a, b in pairwise(ids.offsets.to_pylist())), pa.binary())

    return F.arrow_udf(decode, "binary")(column)


def read_ranks(folder: str | None = None) -> bytes:
    """The content of the multilingual rank file in a folder of tokenizers (default: ``TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return file.read()


def token_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode all documents; digests of their ids and of the decoded bytes."""
    ranks = read_ranks(tokenizer_dir)
    encoded = encode_documents(read_table(spark, tables_dir, "documents").select("doc_id", "text"), ranks)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(decode_ids(ranks), 256).alias("decoded_sha256"),
    )
