"""Find documents that hold benchmark items, also with words changed, added or missing.

A random walk turns edit distance into Hamming distance: it steps through a
word sequence, writes down the current word, and moves on or stays as a coin
tossed for that word and step says.  After an edit, the walks of two similar
sequences fall into step again, so most of what they write agrees.  Sampling
a few of the written words gives keys that similar windows share with good
odds; several walks and every start within an item raise them.  Windows of an
item's size around equal keys are then compared exactly.  Items of a few words
are looked for as they are.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from surveylens.llm.text import read
from surveylens.llm.word_hashes import PLAIN_WORDS, shingles, slices, word_hashes

STEPS = 16
#: Which of the words written by each walk its key is made of.  The last walk is for short items only.
SAMPLED = ((0, 2, 4, 6, 8, 11), (0, 1, 3, 5, 8, 10), (0, 3, 5, 7, 9, 12), (0, 1, 2, 3, 5))
SHORT_ITEM_WORDS = 12
LEAST_SIMILARITY = 0.8
#: Items of fewer words are found as exact word sequences only: one edit would be over a fifth of five words
#: or fewer, and leaves too little of six or seven to tell a leak from chance.
LEAST_EDITED_WORDS = 8
BLOCK_ITEMS = 20_000
_FILTER_BITS = 18


def walk_keys(words: np.ndarray, walk: int, starts: np.ndarray, known: np.ndarray | None = None) -> tuple[
        np.ndarray, np.ndarray, np.ndarray]:
    """(start, key, place of the last word taken) of a walk from each start.

    With ``known``, a mark for each word, starts that sample an unmarked word are left out.
    """
    at, last, key = starts, len(words) - 1, np.full(len(starts), walk, np.uint64)
    one, factor = np.uint64(1), np.uint64(0x9E3779B97F4A7C15)
    for step in range(SAMPLED[walk][-1] + 1):
        np.minimum(at, last, out=(at := np.empty_like(at)) if step == 0 else at)
        if step in SAMPLED[walk]:
            if known is not None:
                stay = np.flatnonzero(known[at])
                starts, at, key = starts[stay], at[stay], key[stay]
            word = words[at]
            key = (key ^ word) * factor
            key ^= key >> np.uint64(29)
            if step == SAMPLED[walk][-1]:
                break
        else:
            word = words[at]
        # Each word has a coin for every step of every walk: the bits of its hash.
        at = at + ((word >> np.uint64(walk * STEPS + step)) & one).astype(np.int64)
    return starts, key, at


def best_match(item: np.ndarray, words: np.ndarray) -> tuple[int, int, int]:
    """The stretch of ``words`` closest to ``item``: (edits, start, end)."""
    n = len(words)
    places = np.arange(n + 1)
    cost, start = np.zeros(n + 1, np.int64), places.copy()
    for i, word in enumerate(item, 1):
        # Codes hold the cost and, for equal costs, prefer the later start.
        code = cost * (n + 1) + (n - start)
        change = np.minimum(code[:-1] + (words != word) * (n + 1), code[1:] + n + 1)
        code = np.concatenate([[i * (n + 1) + n], change])
        # Missing words: the cheapest way from any place to the left, one edit a word.
        code = np.minimum.accumulate(code - places * (n + 1)) + places * (n + 1)
        cost, start = code // (n + 1), n - code % (n + 1)
    end = int(cost.argmin())
    return int(cost[end]), int(start[end]), end


class Items:
    """Benchmark items with the keys of their walks."""

    def __init__(self, ids: list, texts: list[str | None]) -> None:
        words, begins = word_hashes(pa.array(texts, pa.string()), PLAIN_WORDS)
        self.ids, self.words = ids, [words[a:b] for a, b in zip(begins, begins[1:], strict=False)]
        keys, owner, place = [], [], []
        self.exact: dict[int, dict[int, list[int]]] = {}  # items by number of words and hash
        self.walks = len(SAMPLED) - all(len(item) >= SHORT_ITEM_WORDS for item in self.words)
        for i, item in enumerate(self.words):
            if 0 < len(item) < LEAST_EDITED_WORDS:
                self.exact.setdefault(len(item), {}).setdefault(int(shingles(item, len(item))[0]), []).append(i)
                continue
            for walk in range(len(SAMPLED) - (len(item) >= SHORT_ITEM_WORDS) if len(item) else 0):
                starts, key, taken = walk_keys(np.append(item, np.uint64(0)), walk, np.arange(len(item)))
                inside = taken < len(item)
                keys.append(key[inside])
                owner.append(np.full(inside.sum(), i))
                place.append(starts[inside])
        self.keys, self.owner, self.place = (np.concatenate(x) if x else np.zeros(0, t) for x, t in (
            (keys, np.uint64), (owner, np.int64), (place, np.int64)))
        order = np.argsort(self.keys, kind="stable")
        self.keys, self.owner, self.place = self.keys[order], self.owner[order], self.place[order]
        self.word_seen, self.key_seen = _marks(words), _marks(self.keys)

    def exact_leaks(self, words: np.ndarray, begins: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """The first place of each item of a few words in each text."""
        for n, by_hash in self.exact.items():
            keys, seen = shingles(words, n), set()
            for start in np.flatnonzero(np.isin(keys, np.array(list(by_hash), np.uint64))).tolist():
                text = int(np.searchsorted(begins, start, "right")) - 1
                at, key = start - int(begins[text]), int(keys[start])
                if start + n <= begins[text + 1] and (text, key) not in seen:
                    seen.add((text, key))
                    yield from ((text, i, 0, at, at + n) for i in by_hash[key])

    def leaks(self, words: np.ndarray, begins: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """(text, item, edits, start, end) of the closest stretch for each item that a text holds."""
        yield from self.exact_leaks(words, begins)
        known, near = _marked(self.word_seen, words), defaultdict(set)
        for walk in range(self.walks if len(words) else 0):
            for begin in range(0, len(words), 1 << 17):
                starts, key, _ = walk_keys(words, walk, np.arange(begin, min(len(words), begin + (1 << 17))), known)
                hit = np.flatnonzero(_marked(self.key_seen, key))
                low, high = (np.searchsorted(self.keys, key[hit], side) for side in ("left", "right"))
                for start, a, b in zip(starts[hit], low, high, strict=True):
                    for k in range(a, b):
                        text = int(np.searchsorted(begins, start, "right")) - 1
                        near[text, int(self.owner[k])].add(int(start - self.place[k] - begins[text]))
        for (text, i), offsets in near.items():
            own = words[begins[text]:begins[text + 1]]
            item, found, done = self.words[i], [], -len(words)
            most = int(len(item) * (1 - LEAST_SIMILARITY) + 1e-9)
            for begin in sorted(offsets):
                if begin <= done:
                    continue
                # One comparison serves all keys that put the item within half its size.
                a, done = max(0, begin - most), begin + len(item) // 2
                near_by = own[a:max(0, done + len(item) + most)]
                if np.isin(item, near_by).sum() < len(item) - most:
                    continue  # each missing word is an edit
                edits, start, end = best_match(item, near_by)
                if edits <= most:
                    found.append((edits, a + start, a + end))
            if found:
                yield text, i, *min(found)


def _marks(keys: np.ndarray) -> np.ndarray:
    out = np.zeros(1 << _FILTER_BITS, bool)
    out[keys >> np.uint64(64 - _FILTER_BITS)] = True
    return out


def _marked(marks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return marks[keys >> np.uint64(64 - _FILTER_BITS)]


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item that it holds: the closest stretch of its text.

    Words are runs of letters and digits, with A to Z as a to z; ``similarity`` is 1 less the
    edits for each word of the item, 0.8 or more.  Items under 8 words are found as exact word
    sequences; filter by ``n_words`` where one or two words may turn up by chance.  Items without a
    word are never found.  ``first_word`` and ``n_words`` place the stretch.  Each block of 20,000 items
    goes to the tasks as a whole and meets every document, so a benchmark may be of any size.
    """
    spark, out, block = docs.sparkSession, None, []
    schema = "doc_id long, item_id long, similarity double, first_word long, n_words long"

    def search(rows: list) -> DataFrame:
        ids, texts = [r["item_id"] for r in rows], [r["text"] for r in rows]

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items = Items(ids, texts)
            for batch in slices(batches):
                doc_ids = batch.column("doc_id").to_pylist()
                found = [(doc_ids[text], ids[i], 1 - edits / len(items.words[i]), start, end - start)
                         for text, i, edits, start, end in items.leaks(*word_hashes(batch.column("text"), PLAIN_WORDS))]
                if found:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x, t) for x, t in zip(zip(*found, strict=True), (pa.int64(), pa.int64(), pa.float64(), pa.int64(),
                                                                                  pa.int64()), strict=True)],
                        ["doc_id", "item_id", "similarity", "first_word", "n_words"])

        return docs.select("doc_id", "text").filter("text is not null").mapInArrow(find, schema)

    for row in benchmark.select("item_id", "text").filter("text is not null").toLocalIterator():
        block.append(row)
        if len(block) == BLOCK_ITEMS:
            found, block = search(block), []
            out = found if out is None else out.unionByName(found)
    if block:
        found = search(block)
        out = found if out is None else out.unionByName(found)
    return spark.createDataFrame([], schema) if out is None else out


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items found in all documents."""
    return find_leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
