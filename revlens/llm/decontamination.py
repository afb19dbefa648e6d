"""Finding benchmark items inside training texts.

The test items form a small BM25 index. Every passage of every training text is
a query against it: bounds per block of items rule out almost all of them
(block-max WAND), items that can reach the threshold are scored exactly, and
those above it are verified word for word.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, repeat
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.tables import id_and_text, in_slices, stored

SHINGLE = 5
#: Items whose bounds are kept together.
BLOCK = 8
#: Characters of test items in one index, which bounds what is sent to the tasks.
INDEX_CHARS = 20_000_000

_words = re.compile(r"\w+").findall


def _shingles(words: list[str], size: int = SHINGLE) -> set[tuple[str, ...]]:
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def item_words(question: str | None, answer: str | None) -> tuple[list[str], list[str]]:
    return _words((question or "").lower()), _words((answer or "").lower())


def _stride(text: tuple) -> int:
    """Half the words of the passages that an item is looked for in: a power of two, with room for some added words."""
    return 1 << ((len(text[1]) + len(text[2])) * 5 // 4 - 1).bit_length()


@dataclass
class Statistics:
    """Over all test items: how many there are and how many hold each word."""

    items: int
    found_in: dict[str, int]

    @classmethod
    def of(cls, texts: list[tuple]) -> Statistics:
        return cls(len(texts), Counter(w for _, q, a in texts for w in {*q, *a}))


class ItemIndex:
    """BM25 impacts of test items, each scaled so that a passage with all its words scores 1."""

    def __init__(self, items: list[tuple], threshold: float, statistics: Statistics | None = None, k1: float = 1.2, b: float = 0.75):
        """``items``: id, question and answer; those without a word are left out.

        ``statistics`` are those of all items, if these are only some of them.
        """
        self.threshold = threshold
        texts = [(i, *item_words(q, a)) for i, q, a in items]
        # Items of about one length lie together and share passages twice as long as the longest may be.
        texts = sorted((x for x in texts if x[1] or x[2]), key=lambda x: _stride(x))
        self.ids = [i for i, _, _ in texts]
        #: Words in a question's shingles: a short question is a single one.
        self.sizes = [min(SHINGLE, len(q)) for _, q, _ in texts]
        self.questions = [_shingles(q, n) if q else set() for (_, q, _), n in zip(texts, self.sizes)]
        self.answers = [set(a) for _, _, a in texts]
        known = statistics or Statistics.of(texts)
        self.impacts: list[dict[str, float]] = []
        for text in texts:
            words = text[1] + text[2]
            impact = {
                w: log(1 + (known.items - known.found_in[w] + 0.5) / (known.found_in[w] + 0.5)) * n * (k1 + 1) / (n + k1 * (1 - b + b * len(words) / _stride(text)))
                for w, n in Counter(words).items()
            }
            total = sum(impact.values())
            self.impacts.append({w: x / total for w, x in impact.items()})
        #: Items of each block by number; all of a block have the same stride.
        self.blocks = [
            chunk[at : at + BLOCK]
            for chunk in (list(g) for _, g in groupby(range(len(texts)), key=lambda n: _stride(texts[n])))
            for at in range(0, len(chunk), BLOCK)
        ]
        self.strides = np.array([_stride(texts[block[0]]) for block in self.blocks], np.int64)
        self._bound_blocks(Counter(w for _, q, a in texts for w in {*q, *a}))

    def _bound_blocks(self, found_in: Counter) -> None:
        """Block maxima of the rarer words, and what the commonest words can add at most.

        Words are set aside as common, most frequent first, while no item could
        reach half the threshold by them alone. A passage without a rarer word
        of a block's items then cannot reach the threshold there.
        """
        common, sums = set(), [0.0] * len(self.impacts)
        holders = defaultdict(list)
        for n, impact in enumerate(self.impacts):
            for w in impact:
                holders[w].append(n)
        for w, _ in found_in.most_common():
            if any(sums[n] + self.impacts[n][w] > self.threshold / 2 for n in holders[w]):
                break
            common.add(w)
            for n in holders[w]:
                sums[n] += self.impacts[n][w]
        self.common_bound = np.array([max(sums[n] for n in block) for block in self.blocks])
        block_of = {n: k for k, block in enumerate(self.blocks) for n in block}
        # Block maxima of all words in a row: word n has those from _first[n] to _first[n + 1].
        self._number = {w: n for n, w in enumerate(holders.keys() - common)}
        first, blocks, most = [0], [], []
        for w in self._number:
            bounds: dict[int, float] = {}
            for n in holders[w]:
                bounds[block_of[n]] = max(bounds.get(block_of[n], 0.0), self.impacts[n][w])
            blocks += bounds.keys()
            most += bounds.values()
            first.append(len(blocks))
        self._first, self._block, self._most = np.array(first), np.array(blocks, np.int64), np.array(most, float)

    def search(self, text: str) -> Iterator[tuple[int, float, int, list[str]]]:
        """Item number, score, and the passage's first word and words, of all matches above the threshold."""
        words = _words(text.lower())
        rarer = np.fromiter(map(self._number.get, words, repeat(-1)), np.int64, len(words))
        at = np.flatnonzero(rarer >= 0)
        # Where each word's block maxima are, once for every time it stands in the text.
        held = rarer[at]
        sizes = self._first[held + 1] - self._first[held]
        entries = np.arange(sizes.sum()) + np.repeat(self._first[held] - np.cumsum(sizes) + sizes, sizes)
        # A passage is two strides of its block long, so a word lies in two; it counts once in each.
        passage = np.repeat(at, sizes) // self.strides[self._block[entries]]
        passages, entries = np.divmod(np.unique(np.concatenate([passage, np.maximum(passage - 1, 0)]) * len(self._block) + np.tile(entries, 2)), max(1, len(self._block)))
        cells, cell = np.unique(passages * len(self.blocks) + self._block[entries], return_inverse=True)
        bounds = np.bincount(cell, self._most[entries], len(cells))
        possible = bounds + self.common_bound[cells % max(1, len(self.blocks))] >= self.threshold - 1e-9
        for passage, block in (divmod(c, len(self.blocks)) for c in cells[possible].tolist()):
            stride = int(self.strides[block])
            inside = words[passage * stride : (passage + 2) * stride]
            held = set(inside)
            for n in self.blocks[block]:
                score = sum(x for w, x in self.impacts[n].items() if w in held)
                if score >= self.threshold:
                    yield n, score, passage * stride, inside


def _word_counts(items: DataFrame) -> DataFrame:
    """``word, n``: how many items hold each word."""

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            found = [w for q, a in zip(*(batch.column(c).to_pylist() for c in ("question", "answer"))) for w in set(sum(item_words(q, a), []))]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], ["word"])

    return items.select("question", "answer").mapInArrow(words, "word string").groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def find_benchmark_items(
    docs: DataFrame, items: DataFrame, threshold: float = 0.5, min_question: float = 0.8, min_answer: float = 0.5, index_chars: int = INDEX_CHARS
) -> DataFrame:
    """Test items that occur in the texts of ``docs``, one row for each document and item.

    ``items`` has ``item_id, question, answer``. A match scores at least
    ``threshold`` of the item's own BM25 score and is verified: the passage
    holds at least ``min_question`` of the question's five-word shingles and
    ``min_answer`` of the answer's words. A question of fewer words is held if
    they stand in the passage in sequence. An item without a question or without
    an answer is checked by the part it has, and one without a word never
    matches. Returns ``doc_id, item_id, score, question_overlap,
    answer_overlap, first_word`` of the best passage (ties: the first). Null
    texts match nothing, repeated rows give repeated results, an empty table of
    either kind gives an empty result, and other columns are ignored.

    An item is looked for in passages of two to five times its own length, and word
    frequencies are those of all items. So other items change a match only by
    sharing its words, and it makes no difference that items exceeding what one index
    may hold (``index_chars``) are searched in several.
    """
    item_type = items.schema["item_id"].dataType.simpleString()
    items = items.select("item_id", F.col("question").cast("string"), F.col("answer").cast("string"))
    size = items.agg(F.sum(F.coalesce(F.length("question"), F.lit(0)) + F.coalesce(F.length("answer"), F.lit(0)))).first()[0]
    shards = (size or 0) // index_chars + 1
    rows = id_and_text(docs)
    schema = (
        f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, item_id {item_type}, "
        "score double, question_overlap double, answer_overlap double, first_word long"
    )
    found = None
    counts = stored(_word_counts(items), "item-words") if shards > 1 else None
    n_items = items.where(F.concat_ws(" ", "question", "answer").rlike(r"(?U)\w")).count() if shards > 1 else 0
    for shard in range(shards):
        own = items.where(F.pmod(F.xxhash64("item_id", "question"), F.lit(shards)) == shard)
        statistics = None
        if shards > 1:
            words = counts.join(_word_counts(own).select("word"), "word", "left_semi")
            statistics = Statistics(n_items, dict(words.toLocalIterator()))
        index = ItemIndex([tuple(r) for r in own.collect()], threshold, statistics)  # about index_chars characters
        matches = rows.mapInArrow(_matcher(index, min_question, min_answer), schema)
        found = matches if found is None else found.unionByName(matches)
    return found


def _matcher(index: ItemIndex, min_question: float, min_answer: float):
    def matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            rows = []
            for row, text in enumerate(batch.column("text").to_pylist()):
                best: dict[int, tuple] = {}
                for n, score, start, words in index.search(text):
                    question, answer = index.questions[n], index.answers[n]
                    asked = len(question & _shingles(words, index.sizes[n])) / len(question) if question else 1.0
                    told = len(answer.intersection(words)) / len(answer) if answer else 1.0
                    if asked >= min_question and told >= min_answer:
                        best[n] = max(best.get(n, ()), (score, asked, told, -start))
                rows += [(row, index.ids[n], s, q, a, -start) for n, (s, q, a, start) in best.items()]
            if rows:
                row, item, *figures = zip(*rows)
                columns = [batch.column("doc_id").take(pa.array(row)), pa.array(item), *map(pa.array, figures)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "score", "question_overlap", "answer_overlap", "first_word"])

    return matches


def drop_contaminated(docs: DataFrame, items: DataFrame, **limits) -> DataFrame:
    """Keep the documents in which no test item is found, all columns unchanged."""
    found = find_benchmark_items(docs, items, **limits).select("doc_id").distinct()
    return docs.join(stored(found, "contaminated"), "doc_id", "left_anti").select(docs.columns)
