"""Category list text: Python-notation round trips and label extraction."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from revlens.functions.categories import all_labels, first_path_labels, parse_category_json, parse_category_text
from revlens.sources.schemas import CATEGORIES_TYPE

labels = st.one_of(
    st.none(),
    st.text(alphabet=st.characters(codec="utf-8", exclude_categories=("Cs",)), max_size=8),
    st.sampled_from(["Kid's", 'say "hi"', "back\\slash", "tab\tnew\nline", "Crème", "None", "nan", "[x]"]),
)
paths = st.one_of(st.none(), st.lists(labels, max_size=4))
lists = st.lists(paths, max_size=4)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(lists, min_size=1, max_size=150))
def test_python_list_text_round_trip(spark, values):
    rows = [(i, repr(v)) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "i int, t string")
    parsed = {r.i: (r.c.categories, r.c.bad) for r in df.select("i", parse_category_text("t").alias("c")).collect()}
    assert parsed == {i: (v, False) for i, v in enumerate(values)}


def test_escaped_halves_of_characters(spark):
    # Made up for the test: escapes that name both halves of a character, or only one.
    texts = [r"[['\ud83d\ude00']]", r"[['\ud83d']]", r"[['\ude00\ud83d', 'a']]", r"[['\U0001F600']]"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [tuple(r.c) for r in df.select("i", parse_category_text("t").alias("c")).orderBy("i").collect()]
    assert got == [([["😀"]], False), (None, True), (None, True), ([["😀"]], False)]


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(lists, min_size=1, max_size=150))
def test_json_list_text_round_trip(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {CATEGORIES_TYPE.simpleString()}")
    parsed = {r.i: (r.c.categories, r.c.bad) for r in df.select("i", parse_category_json(F.to_json("v")).alias("c")).collect()}
    assert parsed == {i: (v, False) for i, v in enumerate(values)}


def test_labels_of_odd_lists(spark):
    rows = [([["A", "B"], ["A", None]],), (None,), ([],), ([[]],), ([None, ["C"]],), ([None],)]
    df = spark.createDataFrame(rows, f"categories {CATEGORIES_TYPE.simpleString()}")
    got = [(r.a, r.f) for r in df.select(all_labels().alias("a"), first_path_labels().alias("f")).collect()]
    assert got == [
        (["A", "B", "A", None], ["A", "B"]),
        (None, None),
        ([], None),
        ([], []),
        (["C"], None),
        ([], None),
    ]
    assert df.select(F.explode(all_labels())).count() == 5
