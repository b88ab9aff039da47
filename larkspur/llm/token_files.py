"""Binary token files in which any token can be read without decoding what comes before it.

The ids of one file are split into chunks of 8 bits (directly addressable codes, Brisaboa et al.,
2013). Level 0 holds the lowest chunk of every id, level 1 the next chunk of the ids that have
one, and so on. A bitmap per level marks the ids that go on, and a rank directory counts the marks
before each 512 ids, so an id's place on the next level is one look-up and a short count.

File: header (see HEADER), doc_ids int64[docs], is_null uint8[docs] padded to 8 bytes, ends
int64[docs] (tokens up to the end of each document), then per level its length int64, chunks
uint8[length] padded to 8 bytes, bitmap padded to whole runs of 64 bytes, ranks int64[runs].
All numbers are little-endian."""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, filterfalse

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from larkspur.llm.storage import documents, stored
from larkspur.session import work_dir
from larkspur.sources.sinks import file_store

HEADER = struct.Struct("<8sqq")  # magic, documents, tokens
MAGIC = b"DACTOK01"
RUN = 512  # ids per entry of the rank directory
END_ID = 1
FILE_TOKENS = 1 << 24  # a file is closed after the document with which it reaches this many
CACHED_WORDS = 1_000_000  # words after which a task forgets their ids
TOGETHER = 64  # words in one call of the tokenizer


def _padded(data: bytes, to: int = 8) -> bytes:
    return data + bytes(-len(data) % to)


def encode_file(doc_ids: list[int | None], ends: np.ndarray, ids: np.ndarray) -> bytes:
    parts = [HEADER.pack(MAGIC, len(doc_ids), len(ids)),
             np.array([d or 0 for d in doc_ids], "<i8").tobytes(),
             _padded(bytes(d is None for d in doc_ids)), ends.astype("<i8").tobytes()]
    while len(ids):
        more = ids > 0xFF
        bitmap = _padded(np.packbits(more, bitorder="little").tobytes(), RUN // 8)
        marks = np.bitwise_count(np.frombuffer(bitmap, np.uint8)).reshape(-1, RUN // 8).sum(1, dtype=np.int64)
        parts += [struct.pack("<q", len(ids)), _padded((ids & 0xFF).astype(np.uint8).tobytes()), bitmap,
                  (np.cumsum(marks) - marks).astype("<i8").tobytes()]
        ids = ids[more] >> 8
    return b"".join(parts)


class TokenFile:
    """Reads a token file from its bytes or a memory map."""

    def __init__(self, data) -> None:
        magic, docs, self.size = HEADER.unpack_from(data)
        if magic != MAGIC:
            raise ValueError("not a token file")
        at = HEADER.size

        def take(kind: str, count: int, step: int = 8) -> np.ndarray:
            nonlocal at
            found = np.frombuffer(data, kind, count, at)
            at += -(-found.nbytes // step) * step
            return found

        ids, null = take("<i8", docs), take("u1", docs)
        self.doc_ids = [None if n else int(d) for d, n in zip(ids, null)]
        self.ends = take("<i8", docs)
        self.levels = []
        while at < len(data):
            length = int(take("<i8", 1)[0])
            runs = -(-length // RUN)
            self.levels.append((take("u1", length), take("u1", runs * RUN // 8), take("<i8", runs)))

    def _rank(self, level: int, i: int) -> int:
        """Ids before place ``i`` of a level that go on to the next one."""
        length, bitmap, ranks = len(self.levels[level][0]), *self.levels[level][1:]
        if i >= length:
            return len(self.levels[level + 1][0]) if level + 1 < len(self.levels) else 0
        run = bitmap[i // RUN * (RUN // 8):i // 8 + 1].copy()
        run[-1] &= (1 << i % 8) - 1
        return int(ranks[i // RUN]) + int(np.bitwise_count(run).sum())

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Ids ``start`` to ``end`` (exclusive), as uint32, without reading any others."""
        found = np.zeros(max(end - start, 0), np.uint32)
        places = np.arange(len(found))
        for level, (chunks, bitmap, _) in enumerate(self.levels):
            if not len(places):
                break
            found[places] |= chunks[start:end].astype(np.uint32) << np.uint32(8 * level)
            first = start // 8
            more = np.unpackbits(bitmap[first:-(-end // 8)], bitorder="little")[start - 8 * first:end - 8 * first]
            places = places[more.astype(bool)]
            start = self._rank(level, start)
            end = start + len(places)
        return found

    def documents(self) -> Iterator[tuple[int | None, np.ndarray]]:
        start = 0
        for doc_id, end in zip(self.doc_ids, self.ends.tolist()):
            yield doc_id, self.tokens(start, end)
            start = end


class WordEncoder:
    """Ids of whole texts. From a tokenizer that drops white space and never joins what white space
    separates, each different word is encoded once and looked up afterwards; others get whole texts."""

    def __init__(self, tokenizer: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.known: dict[bytes, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        probe = ["The", "cat's", "(12)", "é,", "x"]
        whole, *parts = self._ids([" \n\t ".join(["", *probe, ""]), *probe])
        self.by_word = self.ends_word.any() and np.array_equal(whole, np.concatenate(parts))

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        codes = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(code.ids, "<u4") for code in codes]

    def _learn(self, words: Iterable[bytes]) -> None:
        """Most words are letters, perhaps with a comma or full stop, which is a part of its own. They
        are encoded TOGETHER at a time, which takes half as long, and told apart by the tokens that
        end a part."""
        plain, other = [], []  # word, text, parts
        for word in words:
            text = word.decode("utf-8", "replace")
            parts = 1 if text.isalpha() else 2 if text[-1] in ".," and text[:-1].isalpha() else 0
            (plain if parts else other).append((word, text, parts))
        groups = [tuple(zip(*plain[i:i + TOGETHER])) for i in range(0, len(plain), TOGETHER)]
        for group, ids in zip(groups, self._ids([" ".join(texts) for _, texts, _ in groups])):
            ends, parts = np.flatnonzero(self.ends_word[ids]) + 1, np.cumsum(group[2])
            if len(ends) == parts[-1]:
                data, ends = ids.tobytes(), (4 * ends[parts - 1]).tolist()
                self.known.update(zip(group[0], map(data.__getitem__, map(slice, [0, *ends], ends))))
            else:  # the tokenizer takes a letter apart, and a word has more parts
                other += zip(*group)
        self.known.update(zip((word for word, *_ in other),
                              (ids.tobytes() for ids in self._ids([text for _, text, _ in other]))))

    def encode(self, texts: list[bytes | None]) -> Iterator[bytes]:
        """For each text its ids as little-endian unsigned 32-bit numbers."""
        if not self.by_word:
            for text in texts:
                yield self._ids([(text or b"").decode("utf-8", "replace")])[0].tobytes()
            return
        for at in range(0, len(texts), 256):
            if len(self.known) > CACHED_WORDS:
                self.known.clear()
            # Upper case is not told apart, but for the names of special tokens.
            split = [(t if b"<|" in t else t.lower()).split() for t in (t or b"" for t in texts[at:at + 256])]
            self._learn(set(filterfalse(self.known.__contains__, chain.from_iterable(split))))
            for text in split:
                yield b"".join(map(self.known.__getitem__, text))


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> WordEncoder:
    """The encoder of this Python worker, which keeps the words it knows from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the tasks of an executor already share its cores
    return WordEncoder(tokenizer)


def _write(tokenizer, folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer.value)
        store, base = file_store(folder)
        store.create_dir(base)
        doc_ids, codes, size, number = [], [], 0, 0

        def close() -> pa.RecordBatch:
            # Each attempt at a task writes files of its own; the returned names are those that count.
            name = f"{uuid.uuid4().hex}.tokens"
            ends = np.cumsum([len(c) // 4 for c in codes])
            with store.open_output_stream(f"{base}/{name}") as out:
                out.write(encode_file(doc_ids, ends, np.frombuffer(b"".join(codes), "<u4")))
            row = {"part": TaskContext.get().partitionId(), "number": number, "file": f"{folder}/{name}", "tokens": int(ends[-1])}
            return pa.RecordBatch.from_pylist([row])

        end = struct.pack("<I", END_ID)
        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1).to_pylist())):
                doc_ids.append(doc_id)
                codes.append(ids + end)
                size += len(ids) // 4 + 1
                if size >= FILE_TOKENS:
                    yield close()
                    doc_ids, codes, size, number = [], [], 0, number + 1
        if doc_ids:
            yield close()
    return run


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str) -> DataFrame:
    """Encode the texts of ``docs`` (doc_id, text, any other columns) and write them to token files
    in ``folder``, in ascending order of doc_id (null first).

    Returns the list of files: file, tokens, and start, the number of ids in all files before it.
    A null text is empty. The end id follows every document. The tokenizer file is read on the
    driver and sent to the tasks."""
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())
    files = (docs.select("doc_id", F.col("text").cast("binary").alias("text"))
             .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
             .mapInArrow(_write(tokenizer, folder), "part long, number long, file string, tokens long"))
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)  # a row per file
    return stored(files, "token_files").select(
        "file", "tokens", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            store, path = file_store(row["file"])
            with store.open_input_file(path) as file:
                data = TokenFile(file.read())
            found, start = [], row["start"]
            for doc_id, ids in data.documents():
                found.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                start += len(ids)
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, pa.int64()) for column in zip(*found)], ["doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_files(files: DataFrame) -> DataFrame:
    """What token files hold: per document its doc_id, start (ids of all documents before it),
    n_tokens and the CRC-32 of its ids as little-endian unsigned 32-bit numbers."""
    # A task for each file: by size alone, Spark would read the whole list in one.
    return files.select("file", "start").repartition(max(files.count(), 1)).mapInArrow(
        _read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenized(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write ``docs`` to token files under the shared checkpoint folder and list their documents."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return read_token_files(write_token_files(docs, tokenizer, work_dir(spark, "tokens")))


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token files of all documents, as read back from them."""
    return tokenized(spark, documents(spark, data_dir), data_dir)
