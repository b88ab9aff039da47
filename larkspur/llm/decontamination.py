"""Finding benchmark items that leaked into training documents.

The benchmark items form a BM25 inverted index, and every passage of every document is a query
against it. All items that score high enough are retrieved, not a top few. As in block-max WAND, the
largest weight of each term in each block of items gives a bound on the scores in that block. It
rules out nearly all pairs of passage and block, and only the others are scored. A retrieved item counts as
leaked if the document then holds enough of both its question and its answer, in order. Short items
with an answer are found by their whole word sequence instead.

The index goes to all tasks, so it is built of at most INDEX_ITEMS items; a larger benchmark is
searched in several passes."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.storage import documents
from larkspur.sources.tables import read_table

INDEX_ITEMS = 5_000
HALF = 64  # words in half a passage; passages overlap by half, and longer items are indexed in parts
BLOCKS = 128  # into which the index entries are cut, by length
LEAST_SCORE = 0.5  # of the score that an entry gets for its own text
LEAST_OVERLAP = 0.5  # of the question's and of the answer's 3-word sequences
LEAST_WORDS = 8  # shorter items must occur whole; without an answer they are everyday phrases and do not count
K1, B = 1.2, 0.75

# Lower-cases ASCII letters and turns ASCII punctuation into spaces.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def fold(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_FOLD).split()


def question_and_answer(text: str) -> tuple[list[bytes], list[bytes]]:
    """The words of an item without its last sentence, and those of that sentence. An item of one
    sentence, or with a very short last one, is all question."""
    cut = max((m.end() for m in re.finditer(r"[.?!:]\s+(?=\S)", text)), default=0)
    question, answer = fold(text[:cut].encode()), fold(text[cut:].encode())
    return (question, answer) if len(question) >= 3 and len(answer) >= 3 else (question + answer, [])


def short_phrase(text: str) -> tuple[bytes, ...]:
    """All words of a short item that has words before and after a sentence end, else nothing."""
    words = tuple(fold(text.encode()))
    parts = [part for part in re.split(r"[.?!:]\s+", text) if fold(part.encode())]
    return words if len(words) < LEAST_WORDS and len(parts) > 1 else ()


def _overlap(part: list[bytes], found: set[tuple]) -> float:
    grams = set(zip(part, part[1:], part[2:]))
    return len(grams & found) / len(grams) if grams else 1.0


class ItemIndex:
    """BM25 index of (item_id, text) rows. Scores are relative to an entry's own text."""

    def __init__(self, items: list[tuple[int, str]]) -> None:
        self.items = [(item_id, *question_and_answer(text)) for item_id, text in items]
        self.phrases: dict[tuple[bytes, ...], list[int]] = {}
        for item_id, text in items:
            if phrase := short_phrase(text):
                self.phrases.setdefault(phrase, []).append(item_id)
        self.lengths: dict[bytes, set[int]] = {}  # of the phrases that begin with a word
        for phrase in self.phrases:
            self.lengths.setdefault(phrase[0], set()).add(len(phrase))
        entries = []  # item number, words
        for number, (_, question, answer) in enumerate(self.items):
            words = question + answer
            parts = math.ceil(len(words) / HALF) if len(words) >= LEAST_WORDS else 0
            entries += [(number, Counter(words[len(words) * i // parts:len(words) * (i + 1) // parts])) for i in range(parts)]
        entries.sort(key=lambda entry: entry[1].total())
        self.item_of = np.array([number for number, _ in entries], np.int64)
        seen = Counter(term for _, words in entries for term in words)
        self.terms = {term: i for i, term in enumerate(seen)}
        mean = sum(w.total() for _, w in entries) / max(len(entries), 1)
        self.per_block = math.ceil(len(entries) / BLOCKS)
        self.block_most = np.zeros((len(seen), BLOCKS), np.float32)
        postings = [[] for _ in seen]
        for entry, (_, words) in enumerate(entries):
            weights = {t: math.log(1 + (len(entries) - seen[t] + 0.5) / (seen[t] + 0.5)) * n * (K1 + 1)
                       / (n + K1 * (1 - B + B * words.total() / mean)) for t, n in words.items()}
            own = sum(weights.values())
            for term, weight in weights.items():
                most = self.block_most[self.terms[term]]
                most[entry // self.per_block] = max(most[entry // self.per_block], weight / own)
                postings[self.terms[term]].append((entry, weight / own))
        self.postings = [(np.array(e), np.array(w)) for e, w in (zip(*p) for p in postings)]

    def _retrieve(self, terms: np.ndarray, blocks: np.ndarray) -> np.ndarray:
        """Entries of the given blocks that score enough for a passage with these different terms."""
        entries, weights = (np.concatenate(c) for c in zip(*(self.postings[t] for t in terms.tolist())))
        scores = np.bincount(entries, weights, len(self.item_of))
        return np.flatnonzero((scores >= LEAST_SCORE - 1e-6) & blocks[np.arange(len(scores)) // self.per_block])

    def _short_leaks(self, words: list[bytes]) -> list[tuple[int, float, float]]:
        if not self.phrases:
            return []
        met = {phrase for i, word in enumerate(words) if word in self.lengths for n in self.lengths[word]
               if (phrase := tuple(words[i:i + n])) in self.phrases}
        return [(item_id, 1.0, 1.0) for phrase in sorted(met) for item_id in self.phrases[phrase]]

    def leaks(self, text: bytes | None) -> list[tuple[int, float, float]]:
        """(item_id, question overlap, answer overlap) of every item that leaked into a text."""
        words = fold(text)
        found = self._short_leaks(words)
        ids = np.fromiter(map(self.terms.get, words, repeat(-1)), np.int64, len(words))
        at = np.flatnonzero(ids >= 0)
        if not len(at):
            return found
        # Different terms of each half passage, as half * number of terms + term.
        terms = np.sort(at // HALF * len(self.terms) + ids[at])
        terms = terms[np.diff(terms, prepend=-1) > 0]
        half, terms = np.divmod(terms, len(self.terms))
        first = np.searchsorted(half, np.arange(len(words) // HALF + 3))
        starts = first[np.flatnonzero(np.diff(first))]
        halves = np.zeros((len(first), BLOCKS), np.float32)
        halves[half[starts]] = np.add.reduceat(self.block_most[terms], starts)
        bounds = halves[:-2] + halves[1:-1] >= LEAST_SCORE - 1e-4
        places: dict[int, list[int]] = {}
        for i in np.flatnonzero(bounds.any(axis=1)).tolist():
            entries = self._retrieve(np.unique(terms[first[i]:first[i + 2]]), bounds[i])
            for number in np.unique(self.item_of[entries]).tolist():
                places.setdefault(number, []).append(i * HALF)
        for number, at in places.items():
            item_id, question, answer = self.items[number]
            grams, reach, done = set(), len(question) + len(answer), 0
            for start in at:  # around each passage, as an item may go beyond it
                start, end = max(start - reach, done), min(start + 2 * HALF + reach, len(words))
                grams.update(zip(words[start:end], words[start + 1:end], words[start + 2:end]))
                done = max(end - 2, start)
            overlaps = _overlap(question, grams), _overlap(answer, grams)
            if min(overlaps) >= LEAST_OVERLAP:
                found.append((item_id, *overlaps))
        return found


def _indexes(items: DataFrame) -> Iterator:
    """Broadcast indexes that together hold all ``items`` (item_id, text)."""
    items = items.select("item_id", "text").where("text is not null")
    parts = max(1, math.ceil(items.count() / INDEX_ITEMS))
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        yield items.sparkSession.sparkContext.broadcast(ItemIndex([tuple(r) for r in rows]))


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, item_id, question_overlap, answer_overlap) for every row of ``docs`` (doc_id, text)
    and item of ``items`` (item_id, text) that leaked into it. Null and short texts hold nothing."""
    def search(index):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(doc_id, *leak) for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1))
                        for leak in index.value.leaks(text.as_py())]
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.float64(), pa.float64()))],
                        ["doc_id", "item_id", "question_overlap", "answer_overlap"])
        return run

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    found = [texts.mapInArrow(search(index), "doc_id long, item_id long, question_overlap double, answer_overlap double")
             for index in _indexes(items)]
    for more in found[1:]:
        found[0] = found[0].union(more)
    return found[0]


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` into which no item leaked, with all their columns. No row is moved."""
    def clean(index, column: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = batch.column(column).cast(pa.binary())
                yield batch.filter(pa.array([not index.value.leaks(t.as_py()) for t in texts], pa.bool_()))
        return run

    for index in _indexes(items):
        docs = docs.mapInArrow(clean(index, docs.columns.index("text")), docs.schema)
    return docs


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which benchmark items leaked into which documents."""
    return find_leaks(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))


def drop_leaking(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return without_leaks(docs, read_table(spark, data_dir, "benchmark"))
