"""Known documents followed through every stage of the corpus pipeline."""

from __future__ import annotations

from collections import Counter

from corpus_pipeline import STAGES, run
from revlens.llm.tables import stored


def test_known_documents_pass_or_go(spark, prose, scratch_dir):
    footer = "Read more of our stories here."
    test_item = f"{prose(900, 30)}. {prose(901, 8)}"
    page = lambda i: f"{prose(i, 120)}\n{footer}"
    rows = [(i, page(i), None, "site") for i in range(30)]
    rows += [(40, "12345 67890 !?", None, "site"), (41, None, None, None), (42, page(70), None, "copies"), (43, page(70), None, None)]
    rows += [(50, f"{prose(50, 60)} {test_item} {prose(51, 60)}", None, "other"), (60, prose(60, 9000), None, "other")]
    docs = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, test_item), (2, prose(902, 40))], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")

    left, kept = [], docs
    for name, stage in STAGES:
        before, kept = kept, stored(stage(spark, kept, scratch_dir), "stage")
        if name != STAGES[-1][0]:
            assert kept.columns == docs.columns
        left.append({r.doc_id for r in before.select("doc_id").collect()} - {r.doc_id for r in kept.select("doc_id").collect()})
        if name == "line dedup":
            assert {r.doc_id for r in kept.where(kept.text.contains(footer)).collect()} == {42, 43}
    languages, lines, copies, tests, packing = left
    assert languages == {40, 41} and not lines and tests == {50} and not packing
    assert copies == {43}

    pieces = run(spark, scratch_dir).collect()
    assert {r.doc_id for r in pieces} == {r[0] for r in rows} - languages - copies - tests
    assert sum(r.doc_id == 60 for r in pieces) > 1  # longer than a sequence
    filled = Counter()
    for r in pieces:
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 4096
