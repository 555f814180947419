"""Byte-level byte-pair encoding of whole texts, and decoding."""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from keepwell.session import ship_package
from keepwell.sources.tables import read_table

# How a text is split before merging: contractions, letters, digits and other signs
# with a leading space, and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SEPARATOR = b"\xff"
# Encoded pieces that a Python worker remembers; beyond it the memory starts anew.
REMEMBERED_PIECES = 600_000
# Texts whose new pieces are merged together.
TEXTS_AT_ONCE = 512


class BytePairEncoder:
    """Encodes and decodes by a table of merge ranks, which are also the token ids.

    Every byte must be a token, and no longer token may hold byte 0xFF, which UTF-8
    never contains: it separates pieces that are merged together.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        if any(SEPARATOR in token and len(token) > 1 for token in ranks):
            raise ValueError("a token of several bytes holds the separator byte 0xFF")
        self.ranks = ranks
        self.packed = {token: rank.to_bytes(4, "little") for token, rank in ranks.items()}
        self.tokens = [b""] * (max(ranks.values()) + 1)
        self.pairs = np.full(1 << 16, -1, np.int32)
        for token, rank in ranks.items():
            self.tokens[rank] = token
            if len(token) == 2:
                self.pairs[token[0] << 8 | token[1]] = rank
        self.split = regex.compile(pattern).findall
        self.known: dict[str, bytes] = {}

    @classmethod
    def from_file(cls, path: str) -> BytePairEncoder:
        """Reads a rank file: one token in base 64 and its rank per line."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """The packed ids of each piece, its bytes merged by rank.

        All pieces are one sequence with separators that nothing merges with.
        Positions wait in a bucket per merge rank. Two levels of bitmaps say which
        ranks have a bucket, so finding the lowest set bit of each level gives the
        next rank, however long the sequence. Tokens form a linked list; positions
        stay in their bucket when the text around them changes, and are skipped
        once they no longer make their rank.
        """
        rank_of = self.ranks.get
        text = SEPARATOR.join([b"", *pieces, b""])
        n = len(text)
        after = list(range(1, n + 2))  # where the token that starts here ends; 0: none starts here
        before = list(range(-1, n))
        codes = np.frombuffer(text, np.uint8).astype(np.int32)
        first = self.pairs[codes[:-1] << 8 | codes[1:]]
        at = np.flatnonzero(first >= 0)
        at = at[np.argsort(first[at], kind="stable")]
        ranks, cuts = np.unique(first[at], return_index=True)
        buckets = {r: part.tolist() for r, part in zip(ranks.tolist(), np.split(at, cuts[1:]))}
        low_bits: dict[int, int] = {}
        high_bits = 0
        for rank in buckets:
            low_bits[rank >> 8] = low_bits.get(rank >> 8, 0) | 1 << (rank & 255)
            high_bits |= 1 << (rank >> 8)
        while high_bits:
            high = (high_bits & -high_bits).bit_length() - 1
            low = low_bits[high]
            lowest = high << 8 | (low & -low).bit_length() - 1
            low_bits[high] = low = low & (low - 1)
            if not low:
                high_bits &= high_bits - 1
            waiting, held = [], 0
            for i in sorted(buckets.pop(lowest)):
                middle = after[i]
                if not middle:
                    continue
                end = after[middle]
                if not end or rank_of(text[i:end]) != lowest:
                    continue
                if i < held:  # its piece has a lower rank to merge first
                    waiting.append((lowest, i))
                    continue
                after[i], after[middle], before[end] = end, 0, i
                start = before[i]
                right, left = rank_of(text[i : after[end]]), rank_of(text[start:end])
                if right is not None:
                    waiting.append((right, i))
                    if right < lowest:
                        held = text.index(SEPARATOR, end)
                if left is not None:
                    waiting.append((left, start))
                    if left < lowest:
                        held = text.index(SEPARATOR, end)
            for rank, i in waiting:
                bucket = buckets.get(rank)
                if bucket is None:
                    buckets[rank] = [i]
                    low_bits[rank >> 8] = low_bits.get(rank >> 8, 0) | 1 << (rank & 255)
                    high_bits |= 1 << (rank >> 8)
                else:
                    bucket.append(i)
        packed, out, i = self.packed, [], 1
        for piece in pieces:
            stop, own = i + len(piece), []
            while i < stop:
                own.append(packed[text[i : after[i]]])
                i = after[i]
            out.append(b"".join(own))
            i += 1
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        """The token ids of whole texts, without special tokens, four little-endian
        bytes an id. Pieces seen before are remembered up to a fixed number."""
        known, split = self.known, self.split
        pieces = [split(text) for text in texts]
        new = set().union(*pieces)
        if len(known) + len(new) > REMEMBERED_PIECES:
            known.clear()
        new = [piece for piece in new if piece not in known]
        raw = [piece.encode() for piece in new]
        known.update((piece, self.packed[r]) for piece, r in zip(new, raw) if r in self.packed)
        rare = [(piece, r) for piece, r in zip(new, raw) if r not in self.packed]
        if rare:
            known.update(zip([piece for piece, _ in rare], self.merge([r for _, r in rare])))
        return [b"".join(map(known.__getitem__, own)) for own in pieces]

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


_encoders: dict[str, BytePairEncoder] = {}


def _encoder(name: str) -> BytePairEncoder:
    """The encoder of a file sent to the executors, built once per Python worker."""
    if name not in _encoders:
        _encoders[name] = BytePairEncoder.from_file(SparkFiles.get(name))
    return _encoders[name]


def _each_text(name: str, out: Callable[[BytePairEncoder, bytes], tuple], schema: pa.Schema) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(name)
        for batch in batches:
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                rows = [out(encoder, ids) for ids in encoder.encode([text or "" for text in part.column(1).to_pylist()])]
                values = [pa.array(column, field.type) for column, field in zip(zip(*rows), list(schema)[1:])]
                yield pa.RecordBatch.from_arrays([part.column(0), *values], schema=schema)
        encoder.known.clear()  # the worker lives on and may get other work

    return run


def _with_encoder(docs: DataFrame, rank_file: str, id_column: str, text_column: str) -> tuple[DataFrame, str]:
    spark = docs.sparkSession
    ship_package(spark)
    spark.sparkContext.addFile(rank_file)
    return docs.select(docs[id_column].cast("long").alias("doc_id"), docs[text_column].alias("text")), os.path.basename(rank_file)


def encode_documents(docs: DataFrame, rank_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The token ids of every whole text: ``doc_id, n_tokens, token_ids array<int>``.

    ``rank_file`` is a file of merge ranks, one base-64 token and its rank per line.
    NULL and empty texts have no tokens. Rows are kept as they are, repeats and NULL
    ids included; other columns are not read.
    """
    texts, name = _with_encoder(docs, rank_file, id_column, text_column)
    schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("token_ids", pa.list_(pa.int32()))])

    def out(encoder: BytePairEncoder, ids: bytes) -> tuple:
        return len(ids) // 4, np.frombuffer(ids, "<u4").astype(np.int32)

    return texts.mapInArrow(_each_text(name, out, schema), "doc_id long, n_tokens long, token_ids array<int>")


def token_digests(docs: DataFrame, rank_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encodes every whole text and decodes it again: ``doc_id, n_tokens`` and SHA-256
    digests of the ids (little-endian, four bytes each) and of the decoded bytes."""
    texts, name = _with_encoder(docs, rank_file, id_column, text_column)
    schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())])

    def out(encoder: BytePairEncoder, ids: bytes) -> tuple:
        return len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(encoder.decode(ids)).hexdigest()

    return texts.mapInArrow(_each_text(name, out, schema), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def run_token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of all documents by the byte-level vocabulary in the
    folder that the environment variable TOKENIZER_DIR names."""
    return token_digests(read_table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
