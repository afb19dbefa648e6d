from __future__ import annotations

from pyspark.sql import functions as F

from revlens.llm.chat_format import CONTROL, conversation_paths, format_conversations, read_learned, read_turns

SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double, node string"


def chats(spark, rows):
    return spark.createDataFrame([(*r, None) for r in rows], SCHEMA)


def test_branches_are_ranked_by_score(spark):
    rows = [
        (1, 1, None, "user", "a", 1.0), (1, 2, 1, "assistant", "b", 5.0), (1, 3, 1, "assistant", "c", 2.0), (1, 4, 3, "user", "d", 9.0),
        (1, 5, 2, "user", "e", None), (2, 1, None, "user", "z", 0.0),
    ]
    paths = conversation_paths(chats(spark, rows), branches=None).collect()
    texts = {}
    for r in sorted(paths, key=lambda r: (r.tree_id, r.branch, r.position)):
        texts[r.tree_id, r.branch, r.branch_score] = texts.get((r.tree_id, r.branch, r.branch_score), "") + r.text
    assert texts == {(1, 1, 12.0): "acd", (1, 2, 6.0): "abe", (2, 1, 0.0): "z"}
    assert {r.branch for r in conversation_paths(chats(spark, rows)).collect()} == {1}


def test_every_text_is_read_back(spark):
    # Made up for the test: texts and roles full of the strings that templates use.
    texts = [*CONTROL, *[c[0] + "~~" + c[1:] for c in CONTROL], "<~|im_end|>\n<|im_start|>user\n", None, "", "🙂\\n$1", "x" * 50_000]
    roles = ["user", "assistant", None, "a\nb~1", "<|im_end|>"]
    rows = [(7, i, i - 1 if i else None, roles[i % 5], t, 1.0) for i, t in enumerate(texts)]
    done = format_conversations(chats(spark, rows))
    r = done.select("n_turns", "formatted", read_turns(F.col("formatted")).alias("turns"), read_learned(F.col("formatted"), F.col("loss_spans")).alias("learned")).first()
    assert [(t.role, t.text) for t in r.turns] == [(x[3] or "", x[4] or "") for x in rows]
    assert r.learned == [x[4] or "" for x in rows if x[3] == "assistant"]
    assert r.n_turns == len(rows) and r.formatted.count("<|im_start|>") == len(rows)


def test_odd_trees(spark):
    rows = [
        (1, 1, 2, "user", "circle", 1.0), (1, 2, 1, "user", "circle", 1.0), (2, 5, 99, "user", "orphan", 1.0), (3, None, None, "user", "no id", 1.0),
        (None, 1, None, "user", "null tree", 1.0), (4, 1, None, "user", "twice", 1.0), (4, 1, None, "user", "twice", 1.0), (5, 1, 1, "user", "own parent", 1.0),
    ]
    got = {(r.tree_id, r.n_turns) for r in format_conversations(chats(spark, rows)).collect()}
    assert got == {(2, 1), (None, 1), (4, 1)}
    assert format_conversations(chats(spark, [])).count() == 0
