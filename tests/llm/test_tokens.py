from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from revlens.llm.packing import pack, plan_configurations
from revlens.llm.token_counts import count_tokens
from revlens.llm.token_ids import token_pieces
from revlens.llm.token_output import best_fit_decreasing, packed_id_rows

# Made up for the test: texts with odd spacing, marks of tokenizers and characters without a piece.
ODD = [
    None, "", " ", "  a  b ", "\n\n x\n", "</s><s> x", "<|endoftext|> y", "▁▁x ▁", "a" * 3000, " " * 2001, "ab" * 700, "中文字" * 40,
    "🙂 🙂", "0" * 500, "É é é", "İstanbul ΟΔΟΣ", "It's I'M don't.", "Ends, so. X", "aaa aaaa",
]


def read_ids(b: bytes) -> list[int]:
    return np.frombuffer(b, "<u4").tolist()


def test_counts_equal_the_library(table, tokenizer, prose):
    rng = random.Random(2)
    texts = ODD + [prose(i, 50) for i in range(20)] + ["".join(rng.choices("aeinrst .\n", k=80)) for _ in range(300)]
    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    got = {r.doc_id: r for r in count_tokens(table(list(enumerate(texts))), tokenizer("piece_bpe_32k.model"), limit=100).collect()}
    for i, text in enumerate(texts):
        n = len(model.encode(text or ""))
        assert (got[i].n_bytes, got[i].n_tokens, got[i].over_limit) == (len((text or "").encode()), n, n > 100), text


def test_pieces_join_to_the_library_ids(table, tokenizer, prose):
    texts = ODD + [prose(1, 900)]
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        library = Tokenizer.from_file(tokenizer(name))
        pieces = defaultdict(dict)
        for r in token_pieces(table(list(enumerate(texts))), tokenizer(name), end_id=1, capacity=64).collect():
            ids = read_ids(r.ids)
            assert len(ids) == r.length <= 64 and r.start == 64 * r.piece
            pieces[r.doc_id][r.piece] = ids
        for i, text in enumerate(texts):
            whole = sum((ids for _, ids in sorted(pieces[i].items())), [])
            assert whole == library.encode(text or "", add_special_tokens=False).ids + [1]


def test_plan_uses_every_piece_once_and_wastes_little():
    rng = random.Random(4)
    lengths = [min(512, int(rng.lognormvariate(4, 1)) + 1) for _ in range(20000)]
    histogram = {k: lengths.count(k) for k in set(lengths)}
    used, sequences = defaultdict(int), 0
    for configuration, times in plan_configurations(histogram, 512):
        assert sum(k * n for k, n in configuration.items()) <= 512 and times > 0
        sequences += times
        for k, n in configuration.items():
            used[k] += n * times
    assert used == histogram
    assert sequences <= 1.01 * sum(lengths) / 512 + 1


def test_packed_places_do_not_overlap(spark):
    lengths = [7] * 12_000 + [100] * 30 + [1] * 50 + [64, 93]
    pieces = spark.createDataFrame([(i // 2, n, "x") for i, n in enumerate(lengths)], "doc_id long, length long, offset string")
    rows = defaultdict(list)
    for r in pack(pieces, 100).collect():
        rows[r.sequence_id].append((r.offset, r.length))
    assert sum(map(len, rows.values())) == len(lengths)
    for places in rows.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 100
    assert pack(pieces.limit(0), 100).count() == 0


def test_best_fit_decreasing_equals_a_plain_search():
    rng = random.Random(5)
    lengths = [rng.randint(1, 100) for _ in range(600)]
    free, rows = [], []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        fitting = [f for f in free if f >= lengths[i]]
        if fitting:
            free.remove(min(fitting))
            free.append(min(fitting) - lengths[i])
        else:
            free.append(100 - lengths[i])
    rows = best_fit_decreasing(lengths, 100)
    assert sorted(x for r in rows for x in r) == list(range(len(lengths)))
    assert sorted(100 - sum(lengths[i] for i in r) for r in rows) == sorted(free)


def test_id_rows_restore_every_document(table, tokenizer, prose):
    texts = [*ODD, prose(1, 400), prose(1, 400)]
    found = defaultdict(dict)
    for r in packed_id_rows(table(list(enumerate(texts))), tokenizer("word_bpe_49k.json"), end_id=49407, width=128).collect():
        ids, ends = read_ids(r.ids), r.cumulative_lengths
        assert len(ids) == 128 and r.position_resets == ends[:-1] and set(ids[ends[-1] :]) <= {49407}
        for segment, a, b in zip(r.segments, ends, ends[1:]):
            found[segment.doc_id][segment.start] = ids[a:b]
    library = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    for i, text in enumerate(texts):
        whole = sum((ids for _, ids in sorted(found[i].items())), [])
        assert whole == library.encode(text or "", add_special_tokens=False).ids + [49407]
    assert packed_id_rows(table([]), tokenizer("word_bpe_49k.json"), end_id=1).count() == 0
