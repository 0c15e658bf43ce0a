import pytest
from pyspark.sql import functions as F

from dexlens.llm import templates
from dexlens.llm.templates import drop_repeated_lines

# Invented log and page lines for the test.
ROWS = [
    (2, "User 17 logged in from host alpha\nthe second document has a line of its own", "x"),
    (1, "User 42 logged in from host alpha\nan ordinary sentence that only this one has\nshort line", "x"),
    (3, "User 99 logged in from host gamma\nshort line\nshort line", "x"),
    (4, "User 5 went away at night quickly", "x"),
    (5, None, "x"), (6, "", None), (None, "User 1 logged in from host beta", "x"),
    (7, "twice the same line in one text\ntwice the same line in one text", "x"),
    (8, "twice the same line in one text", "x"),
]


def test_recurring_templates_stay_in_the_first_document_only(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, leaf string")
    got = {r.doc_id: (r.text, r.n_lines_dropped) for r in drop_repeated_lines(docs).collect()}
    assert got == {
        1: (ROWS[1][1], 0), 2: ("the second document has a line of its own", 1), 3: ("short line\nshort line", 1),
        4: (ROWS[3][1], 0), 5: (None, 0), 6: ("", 0), None: ("", 1), 7: (ROWS[7][1], 0), 8: ("", 1),
    }


@pytest.mark.parametrize("tried_at_once", [1, 64])
def test_every_template_of_a_leaf_is_found(spark, monkeypatch, tried_at_once):
    # Invented log lines for the test: all have seven words and start alike; four forms recur, each with one field that varies.
    monkeypatch.setattr(templates, "TRIED_AT_ONCE", tried_at_once)
    forms = ["the night job {} copied all files", "the night job stopped {} without reason", "the night job found no {} today", "the night job sent mail to {}"]
    single = "the night job is what woke everybody"
    docs = [(k * 10 + i, form.format(name)) for k, form in enumerate(forms) for i, name in enumerate(["alpha", "beta", "gamma"])]
    got = drop_repeated_lines(spark.createDataFrame([*docs, (99, single)], "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in got} == {i: "" if i % 10 else t for i, t in docs} | {99: single}


def test_unrelated_lines_that_start_alike_stay(spark):
    # Invented lines for the test: three of five words agree, four would have to.
    docs = spark.range(3000).selectExpr("id AS doc_id", "concat('the night job a', id, 'x b', id, 'y') AS text", "'mine' AS _key")
    docs = docs.withColumn("text", F.translate("text", "0123456789", "qwertzuiop"))
    got = drop_repeated_lines(docs)
    assert got.columns == [*docs.columns, "n_lines_dropped"]
    assert got.where("n_lines_dropped = 0 AND _key = 'mine'").count() == 3000


def test_repeated_rows_and_empty_table(spark):
    twice = spark.createDataFrame([ROWS[0], ROWS[0]], "doc_id long, text string, line string")
    assert [r.text for r in drop_repeated_lines(twice).collect()] == [ROWS[0][1]] * 2
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert drop_repeated_lines(empty).collect() == []
