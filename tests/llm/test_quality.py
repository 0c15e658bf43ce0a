import re
import textwrap

from dexlens.llm.quality import clean_lines

WORD = re.compile("[^\x20\x09-\x0d]+")


def brute(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(inside))


PROSE = " ".join(f"The {a}boat left {b}port on {a}{b}day {b}{a}." for a, b in zip("abcdefghijk", "lmnopqrstuv"))

# Invented texts for the test.
TEXTS = [
    None, "", " \t\n ", "a", "a b c", "a b c a b c", "a a a a", "x y x y x y\nx y x y", "é è ç\n\né è ç\n # | <>",
    PROSE, PROSE + "\n" + PROSE, "w " * 3000, PROSE + "\nHome | News | Sport | About |",
    " ".join(f"WORD{i}!!" for i in range(80)), " ".join(f"word{i}%%%" for i in range(80)) + ".",
    " | ".join(f"item{i}." for i in range(80)) + " |", "\x0bone\x0ctwo\rthree " * 30, PROSE,
]


def test_measures_equal_brute_force(spark):
    docs = spark.createDataFrame([(i, t, 1, True) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_words int, kept boolean")
    for r in clean_lines(docs).collect():
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert got == brute(TEXTS[r.doc_id]), (r.doc_id, got)
        assert r.base_failed == (got[0] < 50 or 100 * got[4] > 50 * got[0])


def test_verdicts_keep_prose_and_reject_noise(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    kept = {r.doc_id for r in clean_lines(docs).collect() if r.kept}
    assert kept == {9, 12, 17}
    assert clean_lines(docs).where("doc_id = 12").first().clean_text == PROSE


def test_wrapped_prose_stays_whole_and_menus_beside_it_go(spark):
    # Invented texts for the test.
    sentence = "When the boat had left port, Captain Hansen wrote a long letter to the owners of the line and waited for an answer that never came."
    story = " ".join(re.sub(r"\b([a-z]+)\b", rf"\1{end}", sentence) for end in "abcdefgh")
    wrapped = {width: "\n".join(textwrap.wrap(story, width)) for width in (30, 72, 100)}
    texts = [*wrapped.values(), wrapped[72].replace("\n", "\r\n"), wrapped[72] + "\n\n\n" + wrapped[30].upper()]
    menu = "Home\nNews\nSport\n"
    docs = spark.createDataFrame(list(enumerate([*texts, menu + wrapped[72] + "\n" + menu, menu + story + "\nAbout | Contact |\nThe end."])), "doc_id long, text string")
    got = {r.doc_id: (r.kept, r.clean_text) for r in clean_lines(docs).collect()}
    assert got == {i: (True, t) for i, t in enumerate([*texts, wrapped[72] + "\n", story + "\nThe end."])}


def test_prose_of_other_scripts_stays_and_menus_in_it_go(spark):
    # Invented texts for the test: sixty different words each, and a menu.
    scripts = {"Hindi": (0x0915, "।"), "Urdu": (0x0627, "۔"), "Armenian": (0x0561, "։"), "Thai": (0x0E01, ""), "Amharic": (0x1200, "።"), "Russian": (0x0430, ".")}
    rows, prose = [], {}
    for name, (first, mark) in scripts.items():
        words = [chr(first + i % 9) + chr(first + i // 9) + chr(first + i % 7) for i in range(60)]
        prose[name] = "\n".join(" ".join(words[i:i + 12]) + mark for i in range(0, 60, 12))
        rows += [(name, prose[name] + "\n\n" + " | ".join(words[:6]))]
    got = {r.doc_id: (r.kept, r.clean_text.strip()) for r in clean_lines(spark.createDataFrame(rows, "doc_id string, text string")).collect()}
    assert got == {name: (True, text) for name, text in prose.items()}


def test_empty_table(spark):
    assert clean_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []
