"""Line deduplication by log templates, all in built-in expressions.

Lines are parsed by a tree of fixed depth: first by their number of words, then by
their leading words, with every word that holds a digit read as one variable
field. In each leaf the most frequent line stands for a template; the leaf's other
lines belong to it when enough of their words agree place by place, and the places
that differ are the template's variable fields. The most frequent of the lines left
over stands for the next template, until every line stands for one or belongs to one.

A template that recurs keeps its lines in the first document that has it, by
``doc_id``, and is dropped from all later ones. Repeats inside one document stay.

No key gathers rows in one task: leaves and templates are counted with partial
aggregation, and joins on them may be split by adaptive execution.

Defined cases: a null text stays null. Lines of fewer than ``min_words`` words are
never dropped. Null ids sort last. Equal rows (same id and text) count as one
document. An empty table gives an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dexlens.llm.words import SPACE_CLASS, words_of
from dexlens.session import scratch_path

MIN_WORDS = 5
LEADING_WORDS = 3
AGREEING_PERCENT = 70
#: How many lines of a leaf are tried as templates at first, and twice as many each time after; it changes the speed only.
TRIED_AT_ONCE = 64
#: In lines of up to so many words, words are compared by 64-bit hashes. Longer lines, most of the text, keep a byte
#: a word: there a place that differs looks equal once in 256, and only lines that nearly agree can pass by that.
EXACT_WORDS = 24
#: A word with a digit, from its first character on.
DIGIT_WORD = rf"(?<![^{SPACE_CLASS}])[^{SPACE_CLASS}0-9]*+[0-9][^{SPACE_CLASS}]*"


def _parsed(docs: DataFrame, doc_id: str, text: str, min_words: int, leading_words: int) -> DataFrame:
    """One row per long enough line: its document, place, leaf, hash and its words' hashes."""
    line = F.when(F.col("line").rlike("[0-9]"), F.regexp_replace("line", DIGIT_WORD, "0")).otherwise(F.col("line"))
    lines = docs.select(
        F.xxhash64(doc_id, text).alias("document"), F.coalesce(F.col(doc_id).cast("long"), F.lit(2**63 - 1)).alias("rank"),
        F.posexplode(F.split(text, "\n")).alias("place", "line"),
    ).select("document", "rank", "place", words_of(line).alias("words"), F.monotonically_increasing_id().alias("row"))
    # The row number keeps the filter here; below the words it would split every line a second time.
    return lines.where((F.size("words") >= min_words) & (F.col("row") >= 0)).select(
        "document", "rank", "place",
        F.xxhash64(F.size("words"), *[F.get("words", F.lit(i)) for i in range(leading_words)]).alias("leaf"),
        F.xxhash64("words").alias("line"),
        F.when(F.size("words") <= EXACT_WORDS, F.transform("words", lambda w: F.xxhash64(w))).alias("words"),
        F.when(F.size("words") > EXACT_WORDS, F.transform("words", lambda w: (F.hash(w).bitwiseAND(255) - 128).cast("tinyint"))).alias("marks"),
    )


def _templates(lines: DataFrame, agreeing_percent: int) -> DataFrame:
    """``leaf, line, model``: the line that stands for the template of each of ``lines`` (``leaf, line, n, words, marks``).

    Gives what trying one line after the other would, from the most frequent on.
    """
    spark, paths = lines.sparkSession, []

    def agree(a, b):
        """All lines of a leaf have as many words, so both have ``words`` or both have ``marks``."""
        def share(kind):
            return F.size(F.filter(F.zip_with(a[kind], b[kind], lambda x, y: x == y), lambda same: same)) * 100 >= F.size(a[kind]) * agreeing_percent

        return F.when(a["words"].isNotNull(), share("words")).otherwise(share("marks"))

    none = F.array().cast("array<struct<n: bigint, line: bigint, words: array<bigint>, marks: array<tinyint>>>")
    most_frequent = Window.partitionBy("leaf").orderBy(F.desc("n"), F.desc("line"))
    while not paths or not lines.isEmpty():
        tried = lines.withColumn("at", F.row_number().over(most_frequent)).where(F.col("at") <= TRIED_AT_ONCE * 2 ** len(paths))
        tried = tried.groupBy("leaf").agg(F.sort_array(F.collect_list(F.struct("n", "line", "words", "marks")), asc=False).alias("tried"))
        models = tried.select("leaf", F.aggregate("tried", none, lambda found, line: F.when(
            F.exists(found, lambda model: agree(model, line)), found).otherwise(F.concat(found, F.array(line)))).alias("models"))
        itself = F.struct("words", "marks")
        model = F.get(F.filter("models", lambda model: agree(model, itself)), F.lit(0))["line"]
        paths.append(scratch_path(spark, "templates"))
        lines.join(models, "leaf").select("leaf", "line", "n", "words", "marks", model.alias("model")).write.parquet(paths[-1])
        lines = spark.read.parquet(paths[-1]).where("model IS NULL").drop("model")
    return spark.read.parquet(*paths).where("model IS NOT NULL").select("leaf", "line", "model")


def repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS,
                   leading_words: int = LEADING_WORDS, agreeing_percent: int = AGREEING_PERCENT) -> DataFrame:
    """``document, places``: the lines of each document whose template an earlier document has."""
    spark = docs.sparkSession
    path = scratch_path(spark, "lines")
    _parsed(docs, doc_id, text, min_words, leading_words).write.parquet(path)
    parsed = spark.read.parquet(path)

    first = F.min(F.struct("rank", "document")).alias("first")
    path = scratch_path(spark, "distinct-lines")
    parsed.groupBy("leaf", "line").agg(first, F.count(F.lit(1)).alias("n")).write.parquet(path)
    lines = spark.read.parquet(path)
    shared = lines.groupBy("leaf").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("leaf")

    # Words are compared once for each different line of a shared leaf.
    path = scratch_path(spark, "shared-leaves")
    parsed.select("leaf", "line", "words", "marks").join(shared, "leaf").groupBy("leaf", "line").agg(
        F.count(F.lit(1)).alias("n"), F.first("words").alias("words"), F.first("marks").alias("marks")).write.parquet(path)
    joined = _templates(spark.read.parquet(path), agreeing_percent).where("line <> model")

    lines = lines.join(joined, ["leaf", "line"], "left").select(
        "leaf", "line", "first", "n", F.coalesce("model", "line").alias("template"))
    owners = lines.groupBy("leaf", "template").agg(F.min("first").alias("owner"), F.sum("n").alias("n")).where("n > 1").drop("n")
    owned = lines.join(owners, ["leaf", "template"]).select("leaf", "line", F.col("owner.document").alias("owner"))
    return (
        parsed.select("leaf", "line", "document", "place").join(owned, ["leaf", "line"]).where("document <> owner")
        .groupBy("document").agg(F.collect_set("place").alias("places"))
    )


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **settings) -> DataFrame:
    """``docs`` with ``text`` freed of repeated lines, and ``n_lines_dropped``; all other columns as they were."""
    found = repeated_lines(docs, doc_id, text, **settings)
    row = F.struct(*docs.columns)
    keyed = docs.select(F.xxhash64(doc_id, text).alias("document"), row.alias("row")).join(found, "document", "left")
    body = F.col("row")[text]
    kept = F.filter(F.split(body, "\n"), lambda _, place: ~F.array_contains("places", place))
    cleaned = F.when(F.col("places").isNull(), body).otherwise(F.array_join(kept, "\n"))
    columns = [cleaned.alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns if c != "n_lines_dropped"]
    return keyed.select(*columns, F.coalesce(F.size("places"), F.lit(0)).alias("n_lines_dropped"))
