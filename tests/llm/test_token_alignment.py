from __future__ import annotations

from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from revlens.llm.token_alignment import align_tokens, shared_cuts, with_link_counts

# Made up for the test: texts with odd spacing, marks of tokenizers and characters without a token.
ODD = [
    None, "", " ", "  a  b ", "\n\n x\n", "</s><s> x", "<|endoftext|> y", "a ▁ b", "a" * 3000, "中文字" * 40, "🙂 🙂", "0" * 500, "<0x41> q", "a　b  c",
    "x\x00y", "q\n  w", "end ", "w " * 5 + "x" * 300, "It's I'M don't.", "It's I'M don't.",
]


def plain(byte_tokenizer, piece_model, text):
    """Groups of a text's tokens, found by comparing all ends; none if a tokenizer doesn't restore it."""
    spelled = byte_tokenizer.encode(" " + (text or ""), add_special_tokens=False)
    pieces = piece_model.encode(text or "")
    ends_a, done = [], 0
    for i in spelled.ids:
        done += len(byte_tokenizer.id_to_token(i))  # a character a byte
        ends_a.append(done)
    parts = [bytes([int(p[3:5], 16)]) if piece_model.is_byte(i) else p.replace("▁", " ").encode() for i, p in ((i, piece_model.id_to_piece(i)) for i in pieces)]
    if not text or b"".join(parts) != b" " + text.encode():
        return []
    ends_b = np.cumsum([len(p) for p in parts]).tolist()
    groups, low = [], 0
    for end in sorted(set(ends_a) & set(ends_b)):
        groups.append(([i for i, e in zip(spelled.ids, ends_a) if low < e <= end], [i for i, e in zip(pieces, ends_b) if low < e <= end]))
        low = end
    return groups


def test_alignment_equals_a_plain_search(table, tokenizer, prose):
    texts = [*ODD, prose(1, 300), prose(2, 80), prose(2, 80)]
    files = tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")
    a, b = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    groups = [plain(a, b, t) for t in texts]
    links = [Counter((x, y) for xs, ys in g for x in xs for y in ys) for g in groups]
    count = Counter(pair for found in links for pair in found)
    highest = {}
    for (x, _), n in count.items():
        highest[x] = max(n, highest.get(x, 0))
    got = {r.doc_id: r for r in with_link_counts(align_tokens(table(list(enumerate(texts))), *files)).collect()}
    assert len(got) == len(texts)
    for i, (found, g) in enumerate(zip(links, groups)):
        r = got[i]
        assert (r.n_a, r.n_b, r.n_groups) == (sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g)), texts[i]
        assert r.groups == ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in g)
        assert r.n_links == sum(found.values())
        assert r.n_best == sum(n for pair, n in found.items() if count[pair] == highest[pair[0]])
        assert r.count_sum == sum(n * count[pair] for pair, n in found.items())


def test_repeated_rows_and_empty_tables(table, tokenizer):
    files = tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")
    rows = with_link_counts(align_tokens(table([(1, "one two"), (1, "one two"), (2, None)]), *files)).collect()
    assert sorted((r.doc_id, r.n_links, r.count_sum) for r in rows) == [(1, 2, 4), (1, 2, 4), (2, 0, 0)]
    assert with_link_counts(align_tokens(table([]), *files)).count() == 0


def test_cuts_of_long_stretches_without_any():
    a = np.append(0, np.arange(1, 4001, 2))
    b = np.append(0, np.append(np.arange(2, 3999, 2), 3999))
    a = np.sort(np.append(a, 1000))
    assert a[shared_cuts(a, b, np.array([1]), np.array([len(a) - 1]))].tolist() == [1000]
