"""Byte-level BPE ids of whole texts, and the bytes behind ids.

The tiktoken library encodes each match of a split pattern on its own. Its pattern matcher fails on
very long runs of white space and works on one text at a time, so long texts are first cut where
no match can reach across: after a character that is not white space and before one that is. Such
cuts change no id. A token is a string of bytes, not of characters, so ids are decoded to bytes."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.storage import documents

# Contractions, words, numbers and other signs with the space before them, and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PART = 100_000  # characters after which a text is cut
TEXTS = 256  # in one batch of results

# What the split pattern takes for white space (Unicode's White_Space).
_SPACE = "".join(map(chr, (*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))
_CUT = re.compile(f"[^{_SPACE}](?=[{_SPACE}])")
_LONG_SPACE = re.compile(f"(?<![{_SPACE}])[{_SPACE}]{{{PART},}}")


def _cut(text: str) -> Iterator[str]:
    start = 0
    while start < len(text):
        cut = _CUT.search(text, start + PART) if len(text) - start > PART else None
        end = cut.end() if cut else len(text)
        yield text[start:end]
        start = end


def safe_parts(text: str) -> Iterator[tuple[str, bool]]:
    """The parts of a text that can be encoded on their own, and whether a part is a single match:
    a long run of white space, without its last character if a word follows that may take it."""
    at = 0
    for run in _LONG_SPACE.finditer(text) if len(text) >= PART else ():
        yield from ((part, False) for part in _cut(text[at:run.start()]))
        at = run.end() - (run.end() < len(text))
        yield text[run.start():at], True
    yield from ((part, False) for part in _cut(text[at:]))


class ByteEncoder:
    """Encodes and decodes with the ranks of a ``.tiktoken`` file: a token in Base64 and its id per line."""

    def __init__(self, ranks: bytes, pattern: str) -> None:
        found = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.split = tiktoken.Encoding("split", pat_str=pattern, mergeable_ranks=found, special_tokens={})
        self.whole = tiktoken.Encoding("whole", pat_str=r"(?s:.+)", mergeable_ranks=found, special_tokens={})

    def encode(self, text: bytes | None) -> np.ndarray:
        """Bytes that are not valid UTF-8 count as U+FFFD."""
        found = [(self.whole if single else self.split).encode_to_numpy(part, disallowed_special=())
                 for part, single in safe_parts((text or b"").decode("utf-8", "replace"))]
        return np.concatenate(found) if found else np.empty(0, np.uint32)

    def decode(self, ids: np.ndarray) -> bytes:
        return self.split.decode_bytes(ids.tolist())


@lru_cache(maxsize=2)
def _encoder(ranks: bytes, pattern: str) -> ByteEncoder:
    """The encoder of this Python worker, kept from task to task."""
    return ByteEncoder(ranks, pattern)


def _ranks(spark: SparkSession, ranks_file: str):
    with open(ranks_file, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encoded(docs: DataFrame, ranks_file: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """(doc_id, ids) for every row of ``docs`` (doc_id, text, any other columns), in their order.

    A null or empty text has no ids, and special tokens are ordinary text. The file with the ranks
    is read on the driver and sent to the tasks."""
    ranks = _ranks(docs.sparkSession, ranks_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks.value, pattern)
        for whole in batches:
            for batch in (whole.slice(at, TEXTS) for at in range(0, len(whole), TEXTS)):
                ids = [encoder.encode(text.as_py()) for text in batch.column(1)]
                ends = np.cumsum([0, *map(len, ids)])
                values = pa.array(np.concatenate(ids).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)], ["doc_id", "ids"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(run, "doc_id long, ids array<int>")


def decoded(tokens: DataFrame, ranks_file: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``tokens`` (doc_id, ids) with the bytes that the ids stand for as ``data``."""
    ranks = _ranks(tokens.sparkSession, ranks_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks.value, pattern)
        for whole in batches:
            for batch in (whole.slice(at, TEXTS) for at in range(0, len(whole), TEXTS)):
                data = [encoder.decode(ids.values.to_numpy()) if ids.is_valid else b"" for ids in batch.column(1)]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(data, pa.binary())], ["doc_id", "ids", "data"])

    return tokens.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, data binary")


def byte_encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of the ids of every document, and the digest of the bytes decoded from them."""
    ranks_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return decoded(encoded(documents(spark, data_dir), ranks_file), ranks_file).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("data", 256).alias("decoded_sha256"))
