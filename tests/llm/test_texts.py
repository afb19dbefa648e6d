from __future__ import annotations

import time
from pathlib import Path

import numpy as np

from revlens.llm.decontamination import drop_contaminated, find_benchmark_items
from revlens.llm.fingerprints import fingerprint_of, likeness
from revlens.llm.language_id import identify_languages, keep_identified, train_languages
from revlens.llm.line_dedup import drop_site_boilerplate
from revlens.llm.shingles import joined_shingle_hashes, shingle_hashes
from revlens.llm.substring_dedup import compact_windows, repeated_passages
from revlens.llm.tables import Stored


def test_site_boilerplate_goes_and_copies_stay(spark, prose):
    own = [prose(i, 30) for i in range(40)]
    pages = [(i, "a", f"{own[i]}\n  Accept all cookies  \n\nend {i}", "x") for i in range(25)]
    pages += [(100 + i, "b", f"{own[0]}\nAccept all cookies", "x") for i in range(5)]  # too few pages
    pages += [(200 + i, "c", own[30] + "\n" + own[31], "x") for i in range(30)]  # copies of one page
    pages += [(300, "a", None, "x"), (301, "a", "", "x"), (302, None, "Accept all cookies", "x")]
    df = spark.createDataFrame(pages, "doc_id long, host string, text string, lines_dropped string")
    got = {r.doc_id: r for r in drop_site_boilerplate(df).collect()}
    assert len(got) == len(pages)
    assert got[3].text == f"{own[3]}\n\nend 3" and got[3].lines_dropped == 1
    for i, _, text, _ in pages[25:]:
        assert got[i].text == text and got[i].lines_dropped == 0
    assert drop_site_boilerplate(df.limit(0)).count() == 0


def test_boilerplate_goes_from_short_pages_too(spark, prose):
    footer = prose(900, 30)
    pages = [(i, "a", f"{prose(i, 60)}\n{footer}") for i in range(30)] + [(40, "a", f"Hello\n{footer}"), (41, "a", footer)]
    got = {r.doc_id: r for r in drop_site_boilerplate(spark.createDataFrame(pages, "doc_id long, host string, text string")).collect()}
    assert (got[40].text, got[41].text) == ("Hello", "")
    assert all(got[i].text == prose(i, 60) for i in range(30)) and {r.lines_dropped for r in got.values()} == {1}


def test_boilerplate_goes_from_small_sites_too(spark, prose):
    pages = [(i, "a", f"{prose(i, 60)}\nAll rights reserved") for i in range(4)]
    pages += [(10 + i, "b", f"{prose(10 + i, 60)}\nAll rights reserved") for i in range(2)]  # on too few pages to tell
    got = {r.doc_id: r for r in drop_site_boilerplate(spark.createDataFrame(pages, "doc_id long, host string, text string")).collect()}
    assert {i: r.lines_dropped for i, r in got.items()} == {0: 1, 1: 1, 2: 1, 3: 1, 10: 0, 11: 0}


def test_compact_windows_are_the_large_subtrees():
    rng = np.random.default_rng(1)
    hashes = rng.integers(0, 1 << 63, 300).astype(np.uint64) * np.uint64(2)
    expected = set()

    def visit(a, b):  # the Cartesian tree, node by node
        if b - a + 1 >= 20:
            c = a + int(hashes[a : b + 1].argmin())
            expected.add((a, c, b))
            visit(a, c - 1)
            visit(c + 1, b)

    visit(0, len(hashes) - 1)
    _, left, centre, right = compact_windows(hashes, 20)
    assert set(zip(left.tolist(), centre.tolist(), right.tolist())) == expected
    assert len(compact_windows(hashes[:19], 20)[0]) == 0


def test_texts_hashed_together_have_their_own_hashes_and_windows(prose):
    texts = ["", prose(1, 90), "too few words", prose(2, 5), "", "ΑΣ " * 70, prose(3, 30_000), ""]
    hashes, bounds = joined_shingle_hashes(texts)
    value, *places = compact_windows(hashes, 20, bounds)
    for n, text in enumerate(texts):
        own = shingle_hashes(text) if len(text.split()) >= 5 else np.zeros(0, np.uint64)
        assert hashes[bounds[n] : bounds[n + 1]].tolist() == own.tolist()
        here = (places[1] >= bounds[n]) & (places[1] < bounds[n + 1])
        alone = compact_windows(own, 20)
        assert [x.tolist() for x in alone] == [value[here].tolist(), *((x[here] - bounds[n]).tolist() for x in places)]


def test_repeated_passages_are_found_with_edits(table, prose):
    passage = prose(50, 80).split()
    edited = passage[:40] + ["changed"] + passage[41:]
    rows = [(i, prose(i, 120)) for i in range(12)]
    rows += [(20 + i, " ".join([prose(100 + i, 60), *passage, prose(200 + i, 70)])) for i in range(6)]
    rows += [(30, " ".join([prose(300, 90), *edited])), (40, None), (41, ""), (42, prose(42, 30)), (43, prose(42, 30)), (None, rows[0][1])]
    rows += [(60, " ".join(passage[:45])), (61, prose(61, 150)), (62, prose(61, 150))]
    found = repeated_passages(table(rows)).collect()
    touched = {x for r in found for x in (r.doc_id, r.same_as)}
    assert touched == {*range(20, 26), 30, 61, 62}
    whole = next(r for r in found if r.doc_id == 62)
    assert (whole.first_word, whole.n_words, whole.same_as, whole.similarity) == (0, 150, 61, 1.0)
    exact = [r for r in found if r.doc_id in range(21, 26)]
    assert all((r.first_word, r.n_words) == (60, 80) for r in exact if r.same_as != 30)
    assert repeated_passages(table([])).count() == 0


def test_passages_inside_a_failing_run_are_found(table, prose):
    same = [prose(400 + i, 50) for i in range(3)]
    between = lambda seed: f" {prose(seed, 7)} ".join(same)
    phrase = " ".join(same[0].split()[20:27])  # stands before the passage in one text too
    early = [(4, f"{prose(5, 80)} {same[0]}"), (3, f"{prose(6, 30)} {phrase} {prose(7, 40)} {same[0]}")]
    found = repeated_passages(table([(1, between(1)), (2, between(2))])).collect()
    held = {w for r in found for w in range(r.first_word, r.first_word + r.n_words)}
    assert held >= {*range(50), *range(57, 107), *range(114, 164)} and all(r.similarity >= 0.8 for r in found)
    assert [(r.n_words, r.similarity) for r in repeated_passages(table(early)).collect()] == [(50, 1.0)]


def test_passages_around_a_common_line_are_found(table, prose):
    line = prose(1, 38)
    rows = [(i, f"{prose(1000 + i, 60)} {line} {prose(2000 + i, 60)}") for i in range(40)]
    for n in range(30):  # two texts share 12 more words around the line
        passage = f"{prose(3000 + n, 6)} {line} {prose(4000 + n, 6)}"
        rows += [(100 + 2 * n + k, f"{prose(5000 + 2 * n + k, 60)} {passage} {prose(6000 + 2 * n + k, 60)}") for k in (0, 1)]
    found = {(r.doc_id, r.same_as) for r in repeated_passages(table(rows)).collect()}
    assert found == {(101 + 2 * n, 100 + 2 * n) for n in range(30)}


def test_passages_in_texts_of_one_template_are_found(table, prose):
    """All pairs that share 50 words in a row, found by comparing every stretch of every text."""
    lines = prose(1, 20), prose(2, 20)
    framed = lambda seed: f"{lines[0]} {prose(seed, 10)} {lines[1]}"
    text = lambda seed, passage: f"{prose(10_000 + seed, 40)} {passage} {prose(20_000 + seed, 40)}"
    rows = [(i, text(i, framed(1000 + i))) for i in range(40)]
    rows += [(100 + i, text(100 + i, framed(2000 + i // 2))) for i in range(120)]
    holders = {}
    for i, t in rows:
        words = t.split()
        for at in range(len(words) - 49):
            holders.setdefault(tuple(words[at : at + 50]), set()).add(i)
    want = {tuple(sorted(x)) for x in holders.values() if len(x) > 1}
    assert len(want) == 60
    found = {tuple(sorted((r.doc_id, r.same_as))) for r in repeated_passages(table(rows)).collect()}
    assert found == want


def test_edited_passages_beside_common_lines_are_found(table, prose):
    """Texts that share a passage but for some words, while others share only its two common lines."""
    lines = prose(1, 20), prose(2, 20)
    text = lambda seed, passage: f"{prose(10_000 + seed, 40)} {passage} {prose(20_000 + seed, 40)}"
    rows = [(i, text(i, f"{lines[0]} {prose(1000 + i, 16)} {lines[1]}")) for i in range(40)]
    for n in range(40):
        own = prose(2000 + n, 16).split()
        edited = own[:8] + prose(3000 + n, 1 + n % 3).split() + own[8:]  # one to three words are added
        rows += [(100 + 2 * n, text(100 + 2 * n, " ".join([lines[0], *own, lines[1]])))]
        rows += [(101 + 2 * n, text(101 + 2 * n, " ".join([lines[0], *edited, lines[1]])))]
    found = {tuple(sorted((r.doc_id, r.same_as))) for r in repeated_passages(table(rows)).collect()}
    assert found == {(100 + 2 * n, 101 + 2 * n) for n in range(40)}


def test_passages_around_a_line_that_a_text_repeats_are_found(table, prose):
    rows = []
    for n in range(12):  # the first text holds the line alone before it holds the passage
        line, before, after = prose(n, 46), prose(100 + n, 4), prose(200 + n, 4)
        rows += [(2 * n, f"{line} {prose(300 + n, 60)} {before} {line} {after} {prose(400 + n, 60)}")]
        rows += [(2 * n + 1, f"{prose(500 + n, 60)} {before} {line} {after} {prose(600 + n, 60)}")]
    found = {tuple(sorted((r.doc_id, r.same_as))) for r in repeated_passages(table(rows)).collect() if r.n_words == 54}
    assert found == {(2 * n, 2 * n + 1) for n in range(12)}


def test_stored_tables_leave_no_shuffle_files(spark):
    files = lambda: set(Path(spark.conf.get("spark.local.dir")).rglob("shuffle_*.data"))
    before = files()
    table = Stored(spark.range(1000).repartition(3, "id"), "numbers")
    until = time.time() + 20  # Spark deletes them in the background
    while files() - before and time.time() < until:
        time.sleep(0.1)
    assert not files() - before and table.df.count() == 1000
    table.drop()


def test_fingerprints_estimate_shingle_overlap(spark, prose):
    text = prose(1, 900)
    words = text.split()
    pairs = [(text, text), (text, prose(2, 900)), ("", ""), ("a b", "a b"), ("a b", "a c")]
    pairs += [(text, " ".join(words[:n] + prose(n, 900 - n).split())) for n in (300, 600, 800)]
    rows = [(fingerprint_of(a), fingerprint_of(b)) for a, b in pairs]
    df = spark.createDataFrame(rows, "a string, b string")
    for (a, b), r in zip(pairs, df.select(likeness(df.a, df.b).alias("x")).collect()):
        x, y = set(shingle_hashes(a).tolist()), set(shingle_hashes(b).tolist())
        assert abs(r.x - len(x & y) / len(x | y)) < 0.1
    assert fingerprint_of(text.upper()) == fingerprint_of(text)


def test_shingle_hashes_depend_on_the_words_alone(prose):
    text = prose(3, 400)
    spaced = "\n \t".join(text.upper().split()) + " "
    assert (shingle_hashes(text) == shingle_hashes(spaced)).all()
    later = shingle_hashes("One more " + text)
    assert len(later) == 398 and (later[2:] == shingle_hashes(text)).all()
    assert len(set(later.tolist())) == 398
    long = (text + " ") * 800  # longer than what is hashed together
    assert len(long) > 1 << 20 and set(shingle_hashes(long)[400:800].tolist()) == set(shingle_hashes(long)[-800:-400].tolist())
    assert len(shingle_hashes("")) == len(shingle_hashes(" \n")) == len(shingle_hashes("a b")) == 1


def test_languages_are_told_apart_on_held_out_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    model = train_languages(docs.where("doc_id % 5 != 0"), per_language=300)
    held_out = docs.where("doc_id % 5 = 0")
    right = identify_languages(held_out, model).join(held_out.select("doc_id", "lang"), "doc_id").where("lang = lang_pred").count()
    assert right >= 0.98 * held_out.count()


def test_languages_of_odd_rows(spark, table):
    # Made up for the test: two toy languages, one of which stands alone in its family.
    labelled = [("xx", "aba abba baab " * 5), ("yy", "olo lool ollo " * 5), ("yy", None), (None, "aba"), ("xx", "")] * 4
    model = train_languages(spark.createDataFrame(labelled, "lang string, text string"))
    rows = [(1, None), (2, ""), (3, "123 ... !"), (4, "baab aba"), (5, "LOOL"), (5, "LOOL"), (6, "aba " * 100_000)]
    got = sorted((r.doc_id, r.lang_pred) for r in identify_languages(table(rows), model).collect())
    assert got == [(1, "und"), (2, "und"), (3, "und"), (4, "xx"), (5, "yy"), (5, "yy"), (6, "xx")]
    assert sorted(r.doc_id for r in keep_identified(table(rows), model).collect()) == [4, 5, 5, 6]
    none = train_languages(spark.createDataFrame([], "lang string, text string"))
    assert {r.lang_pred for r in identify_languages(table(rows), none).collect()} == {"und"}
    assert sorted(r.doc_id for r in keep_identified(table(rows), none).collect()) == [4, 5, 5, 6]
    assert identify_languages(table([]), model).count() == 0


def test_benchmark_items_are_found_whole_or_nearly(spark, table, prose):
    items = [(i, prose(500 + i, 25), prose(600 + i, 5)) for i in range(60)] + [(90, None, None), (91, "", ""), (92, "one two", None)]
    tests = spark.createDataFrame(items, "item_id long, question string, answer string")
    near = items[7][1].split()
    near[-1] = "changed"
    rows = [(i, prose(i, 400)) for i in range(10)]
    rows += [(20, f"{prose(20, 333)} {items[5][1]}. {items[5][2]}! {prose(21, 90)}"), (21, " ".join([*near, items[7][2]]))]
    rows += [(22, items[9][1]), (23, " ".join(items[9][1].split()[:12])), (24, None), (25, ""), (26, f"{items[3][1].upper()} {items[3][2]}")]
    found = {(r.doc_id, r.item_id) for r in find_benchmark_items(table(rows), tests).collect()}
    assert found == {(20, 5), (21, 7), (26, 3)}
    kept = drop_contaminated(table(rows), tests)
    assert {r.doc_id for r in kept.collect()} == {*range(10), 22, 23, 24, 25}
    assert find_benchmark_items(table(rows), tests.limit(0)).count() == 0
    assert find_benchmark_items(table([]), tests).count() == 0


def test_benchmark_items_with_a_short_question_are_found(spark, table, prose):
    items = [(i, prose(700 + i, 25), prose(800 + i, 5)) for i in range(20)]
    items += [(30, "Who was it?", prose(900, 20)), (31, "Look here now", None)]
    tests = spark.createDataFrame(items, "item_id long, question string, answer string")
    rows = [(1, f"{prose(1, 200)} who was it {items[20][2]} {prose(2, 90)}"), (2, f"It was who? {items[20][2]}")]
    rows += [(3, f"{prose(3, 50)} look here now"), (4, f"Look now here {prose(4, 50)}"), (5, "Who was"), (6, "Who was it?")]
    found = {(r.doc_id, r.item_id) for r in find_benchmark_items(table(rows), tests).collect()}
    assert found == {(1, 30), (3, 31)}


def test_benchmark_matches_do_not_depend_on_other_items(spark, table, prose):
    """Scores equal those of comparing every item with every passage, in one index or several, beside long items or not."""
    items = [(i, prose(1500 + i, 10 + i), prose(1600 + i, 5)) for i in range(40)]
    long = (99, prose(1700, 900), prose(1701, 30))
    tests = lambda rows: spark.createDataFrame(rows, "item_id long, question string, answer string")
    rows = [(i, f"{prose(i, 150)} {items[i][1]} {items[i][2]} {prose(50 + i, 150)}") for i in range(0, 40, 3)]
    # A question whose answer stands far away matches in no company.
    rows += [(70, f"{items[1][1]} {prose(71, 300)} {items[1][2]}"), (71, None), (72, rows[0][1]), (72, rows[0][1]), (73, prose(73, 20_000) + rows[1][1])]
    got = [
        sorted((r.doc_id, r.item_id, round(r.score, 6)) for r in find_benchmark_items(table(rows), tests(some), **limits).collect())
        for some, limits in ((items, {}), (items, {"index_chars": 2000}), ([*items, long], {}))
    ]
    assert got[0] == got[1]
    assert [x[:2] for x in got[2]] == [x[:2] for x in got[0]]
    want = [(i, i) for i in range(0, 40, 3)] + [(72, 0), (72, 0), (73, 3)]
    assert [x[:2] for x in got[0]] == want
