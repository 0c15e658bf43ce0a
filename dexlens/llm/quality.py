"""Line-first cleaning: judge each line, drop the bad ones, then judge what is left.

A document passes two gates. The base gate looks at the whole text: it must have
enough words, and not consist mostly of repeated word sequences. The line gate
removes every line that reads as navigation, boilerplate, shouting or symbol
noise, or that belongs to no finished sentence, and rejects a document that loses
too large a share of its characters that way. Prose may be wrapped: lines that a
sentence runs through are searched for sentence marks together.

Everything is a built-in expression over one row: no shuffle, no Python, and
every text is read whole.

Defined cases: a null or blank text has no words and fails the base gate. Blank
lines are neither good nor bad. Repeated rows are judged alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dexlens.llm.words import has_word, words_of

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_LOST_PERCENT = 30

#: Sentence marks: Latin, Greek and Cyrillic; Chinese and Japanese; Hindi; Urdu and Arabic; Armenian; Ethiopic; Burmese; Khmer; Tibetan.
MARKS = ".!?:;…" "。！？" "।॥" "۔؟؛" "։" "።፧" "။" "។" "།"
#: Any of them. Most characters are ASCII and are settled by the first two, quick tests.
MARK = rf"(?:[.!?:;]|(?=[^\x00-\x7F])[{MARKS}])"
#: Thai and Lao end sentences without a mark.
UNMARKED = r"[\u0E00-\u0EFF]"
#: A sentence mark, perhaps followed by closing quotes or brackets, at the end of a word.
SENTENCE_END = rf"""{MARK}["'”’»)\]]*(\s|$)"""
#: In wrapped text a line, with the next line's first word, fills at least this share of the next line's length.
MIN_FILL_PERCENT = 50
#: What separates the items of menus and breadcrumbs; a line with three is navigation.
SEPARATORS = "|»›•·"
#: No sentence runs on from a line that ends like this: with a sentence mark or a separator.
LINE_ENDS = rf"""({MARK}["'”’»)\]]*|\s[{SEPARATORS}])\s*$"""
#: Phrases of cookie banners, script warnings and page furniture.
BOILERPLATE = (
    r"(?i)\b(enable javascript|javascript is disabled|we use cookies|accept (all )?cookies|cookie policy"
    r"|privacy policy|terms of (use|service)|sign up for our newsletter|subscribe to our newsletter"
    r"|click here to|share this (page|article|post)|skip to (main )?content|back to top|lorem ipsum)\b"
)
#: Two or more marks in a row, as in "word%%%" or "WORD!!".
MARK_RUN = r"[#*$%&|<>!?=_~^]{2,}"
#: A longer line is prose, though it may name such a phrase.
MAX_BOILERPLATE_CHARS = 200
#: One word four times in a row.
STUTTER = r"(?:^|\s)(\S+)(?:\s+\1){3}(?:\s|$)"
#: A line with more than one run of marks for so many characters is noise.
CHARS_PER_MARK_RUN = 40


def goes_on(line: Column, following: Column) -> Column:
    """True where the break between two lines may lie inside a sentence.

    The line ends without a sentence mark or separator, and the next one starts in lower case or is
    not much longer. A menu item or heading right above a paragraph is shorter than that.
    """
    first_word = F.length(F.regexp_extract(following, r"^\s*\S+", 0))
    filled = (F.length(line) + 1 + first_word) * 100 >= F.length(following) * MIN_FILL_PERCENT
    return F.coalesce(
        ~line.rlike(LINE_ENDS) & has_word(line) & has_word(following) & (filled | following.rlike(r"^\s*\p{Ll}")), F.lit(False))


def passages_of(lines: Column) -> Column:
    """``lines`` with those that a sentence may run through joined by line feeds; blank lines stand alone."""
    # Blank lines are never joined to others, so two line feeds in a row only part passages.
    ended = F.transform(lines, lambda line, i: F.when(
        (i == F.size(lines) - 1) | goes_on(line, F.get(lines, i + 1)), line).otherwise(F.concat(line, F.lit("\n"))))
    return F.split(F.array_join(ended, "\n"), "\n\n")


def good_lines(passage: Column, n_repeat_words: Column) -> Column:
    """The lines of ``passage`` that stay: none if it has words but no sentence mark, though its script has them."""
    stay = F.filter(F.split(passage, "\n"), lambda line: ~line_fails(line, n_repeat_words))
    return F.when(passage.rlike(SENTENCE_END) | ~has_word(passage) | passage.rlike(UNMARKED), stay).otherwise(F.array().cast("array<string>"))


def line_fails(line: Column, n_repeat_words: Column) -> Column:
    """True for a line with words that the rules for single lines remove.

    Cheap tests stand before the patterns they guard. ``n_repeat_words`` is the whole
    text's: a word that stands four times in a row makes at least four.
    """
    separated = F.lit(False)
    for mark in SEPARATORS:
        separated = separated | line.contains(" " + mark)
    return has_word(line) & (
        (separated & (F.regexp_count(line, F.lit(f"\\s[{SEPARATORS}](?=\\s|$)")) >= 3))
        | ((F.length(line) <= MAX_BOILERPLATE_CHARS) & line.rlike(BOILERPLATE))
        | ((n_repeat_words >= 4) & line.rlike(STUTTER))
        | (F.regexp_count(line, F.lit(MARK_RUN)) * CHARS_PER_MARK_RUN > F.length(line))
    )


def with_repeated_words(rows: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``: how many words lie in a three-word window that the text holds at least twice.

    ``rows`` has the columns ``words`` and ``n_words``. Windows are compared by a 64-bit
    hash. Only a text that holds some window twice goes on: there each window becomes
    one long, the upper bits of its hash and, below them, its position, in as many bits
    as the text needs, so that equal windows are neighbours after a sort. The steps are
    columns of their own, so that each array is built once for a row.
    """
    none, three = F.array().cast("array<bigint>"), F.lit(3).cast("long")
    tail = lambda name: F.slice(name, F.lit(2), F.greatest(F.size(name) - 1, F.lit(0)))
    joined = lambda a, b: F.xxhash64(a, b)
    rows = rows.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    # Each shift pairs the last entry with null; the two entries made so are cut off.
    rows = rows.withColumn("pairs", F.zip_with("hashes", tail("hashes"), joined))
    rows = rows.withColumn("windows", F.slice(F.zip_with("pairs", tail("pairs"), joined), F.lit(1), F.greatest(F.size("pairs") - 2, F.lit(0))))
    rows = rows.withColumn("low_bits", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.call_function("shiftleft", F.lit(1).cast("long"), F.length(F.bin("n_words"))) - 1))
    rows = rows.withColumn("high_bits", F.bitwise_not("low_bits"))
    rows = rows.withColumn("packed", F.when(F.col("low_bits").isNull(), none).otherwise(F.sort_array(
        F.transform("windows", lambda h, i: h.bitwiseAND(F.col("high_bits")).bitwiseOR(i.cast("long"))))))
    # 0 in the high bits of a difference: the same window as the next one.
    rows = rows.withColumn("steps", F.zip_with("packed", tail("packed"), lambda a, b: a.bitwiseXOR(b).bitwiseAND(F.col("high_bits")) == 0))
    rows = rows.withColumn("at", F.sort_array(F.transform(
        F.filter("packed", lambda x, i: F.get("steps", i) | F.get("steps", i - 1)), lambda x: x.bitwiseAND(F.col("low_bits")))))
    covered = F.zip_with("at", tail("at"), lambda p, following: F.least(three, F.coalesce(following - p, three)))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda sum_, gap: sum_ + gap)
    return rows.withColumn("n_repeat_words", total).drop(
        "hashes", "pairs", "windows", "low_bits", "high_bits", "packed", "steps", "at")


def clean_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", max_lost_percent: int = MAX_LOST_PERCENT) -> DataFrame:
    """One row per row of ``docs``: its measures, verdicts and cleaned text.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, lost_percent, clean_text``. Other columns of ``docs`` are ignored.
    """
    return _judged(docs, doc_id, text, max_lost_percent).drop("row")


def clean_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", max_lost_percent: int = MAX_LOST_PERCENT) -> DataFrame:
    """The rows of ``docs`` that pass both gates, with all their columns and ``text`` freed of failing lines."""
    kept = _judged(docs, doc_id, text, max_lost_percent).where("kept")
    return kept.select(*[F.col("clean_text").alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns])


def _judged(docs: DataFrame, doc_id: str, text: str, max_lost_percent: int) -> DataFrame:
    raw = F.coalesce(F.col(text), F.lit(""))
    row = F.struct(*[F.col(c) for c in docs.columns if c != text], F.lit(1).alias("_"))
    rows = docs.select(F.col(doc_id).alias("doc_id"), row.alias("row"), raw.alias("body"), words_of(F.col(text)).alias("words"))
    rows = with_repeated_words(rows.withColumn("n_words", F.size("words").cast("long")))
    rows = rows.withColumn("lines", F.split("body", "\n")).select(
        "doc_id", "row", "n_words", "n_repeat_words",
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("body", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.filter("lines", has_word).alias("full_lines"),
        F.flatten(F.transform(passages_of(F.col("lines")), lambda passage: good_lines(passage, F.col("n_repeat_words")))).alias("good_lines"),
    )
    length = lambda lines: F.length(F.array_join(lines, ""))
    rows = rows.select(
        "doc_id", "row", "n_words", "word_chars", "n_symbols",
        (F.size("full_lines") - F.size(F.array_distinct("full_lines"))).cast("long").alias("n_dup_lines"), "n_repeat_words",
        F.array_join("good_lines", "\n").alias("clean_text"),
        (100 - 100 * length(F.filter("good_lines", has_word)) / F.greatest(length("full_lines"), F.lit(1))).alias("lost_percent"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    # Always true; it keeps a filter on the verdict above these steps, where below them it would repeat them all.
    once = F.monotonically_increasing_id() >= 0
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (once & ~failed & (F.col("lost_percent") <= max_lost_percent)).alias("kept"),
        "lost_percent", "clean_text", "row",
    )
