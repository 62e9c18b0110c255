"""Quality rules for prose: a table of thresholds compiled into one projection.

Every measure is a built-in Spark expression on the whole text, so the rules
run inside the JVM next to the scan, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labormart.llm.storage import unused_name

WHITE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: Frequent function words of English, German, French, Spanish, Italian, Portuguese,
#: Dutch, Polish, Czech, Swedish, Danish, Turkish, Indonesian, Romanian, Hungarian and Finnish.
STOP_WORDS = ("the", "of", "and", "to", "in", "is", "that", "der", "die", "das", "und", "den", "von", "le", "la", "les",
              "et", "de", "des", "du", "un", "que", "el", "los", "en", "y", "por", "con", "il", "di", "che", "per", "non",
              "uma", "para", "com", "os", "het", "een", "van", "niet", "na", "nie", "jest", "je", "se", "och", "att", "som",
              "og", "det", "til", "ve", "bir", "bu", "yang", "dan", "dengan", "si", "este", "az", "egy", "hogy", "ja", "on")
#: UTF-8 bytes a character from which on a text isn't in Latin letters, so that it needs
#: no stop words, and from which on its script has no spaces between words.
OTHER_SCRIPT, UNSPACED_SCRIPT = 1.4, 2.5
#: measure, least and greatest value that a text may have.
RULES = (
    ("chars_per_word", 3.0, 12.0),
    ("symbols_per_char", None, 0.08),
    ("stop_word_share", 0.02, None),
    ("repeated_line_share", None, 0.45),
)


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _count_of(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _words(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(WHITE))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, "[ \\x09-\\x0D]+")).otherwise(F.array().cast("array<string>"))


def _words_in_repeated_windows(words: Column, width: int = 3) -> Column:
    """How many words lie in a window of ``width`` words that the text repeats."""
    starts = F.sequence(F.lit(0), F.size(words) - width)
    windows = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(width)]))

    def covered(windows: Column) -> Column:
        order = F.array_sort(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
        same = lambda s, e, k: F.coalesce(F.get(s, k)["w"] == e["w"], F.lit(False))
        repeated = _bound(order, lambda s: F.filter(s, lambda e, k: same(s, e, k + 1) | ((k > 0) & same(s, e, k - 1))))
        places = F.array_sort(F.transform(repeated, lambda e: e["i"]))
        gaps = _bound(places, lambda p: F.transform(p, lambda at, k: F.coalesce(F.least(F.get(p, k + 1) - at, F.lit(width)), F.lit(width))))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    count = _bound(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w)))
    return F.when(F.size(words) < width, 0).otherwise(count)


def measure(docs: DataFrame, name: str = "measures") -> DataFrame:
    """``docs`` with one more struct column ``name`` of counts of its text; a
    NULL text counts like an empty one."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.length(F.btrim(line, F.lit(WHITE))) > 0)

    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.translate(text, WHITE, "")).cast("long").alias("word_chars"),
            _count_of(text, SYMBOLS).cast("long").alias("n_symbols"),
            _bound(lines, lambda x: F.struct(F.size(x).alias("all"), (F.size(x) - F.size(F.array_distinct(x))).alias("again"))).alias("lines"),
            _words_in_repeated_windows(words).cast("long").alias("n_repeat_words"),
            F.size(F.filter(words, lambda w: F.lower(w).isin(*STOP_WORDS))).alias("n_stop_words"),
            (F.octet_length(text) / F.greatest(F.length(text), F.lit(1))).alias("bytes_per_char"))

    return docs.withColumn(name, _bound(_words(text), counts))


def _size_in_words(m: Column) -> Column:
    """Words of a text; in a script without spaces, two characters count as one."""
    return F.when(m["bytes_per_char"] < UNSPACED_SCRIPT, m["n_words"]).otherwise(F.greatest(m["n_words"], F.floor(m["word_chars"] / 2)))


def passes(m: Column, rules: Sequence[tuple[str, float | None, float | None]] = RULES) -> Column:
    """The rule table as one condition on the measures ``m``.  Stop words are
    asked only of texts in Latin letters."""
    ratios = {
        "chars_per_word": F.when(m["bytes_per_char"] >= UNSPACED_SCRIPT, None).otherwise(m["word_chars"] / F.greatest(m["n_words"], F.lit(1))),
        "symbols_per_char": m["n_symbols"] / F.greatest(m["word_chars"], F.lit(1)),
        "stop_word_share": F.when(m["bytes_per_char"] >= OTHER_SCRIPT, None).otherwise(m["n_stop_words"] / F.greatest(m["n_words"], F.lit(1))),
        "repeated_line_share": m["lines"]["again"] / F.greatest(m["lines"]["all"], F.lit(1)),
    }
    tests = [ratios[name] >= low for name, low, _ in rules if low is not None]
    tests += [ratios[name] <= high for name, _, high in rules if high is not None]
    return reduce(Column.__and__, [F.coalesce(test, F.lit(True)) for test in tests], F.lit(True))


def judge(docs: DataFrame, rules=RULES, min_words: int = 50, max_repeat_percent: int = 50) -> DataFrame:
    """One row per document: its counts, ``base_failed`` (too short, or too
    many of its words lie in repeated three-word windows) and ``kept``.

    Rows are judged one by one: repeated rows and NULL ids get the same
    verdict as any other.  A NULL, empty or blank text has no words and fails.
    Very long texts are measured whole.
    """
    m = F.col("measures")
    failed = (m["n_words"] < min_words) | (100 * m["n_repeat_words"] > max_repeat_percent * m["n_words"])
    return measure(docs.select("doc_id", "text")).select(
        "doc_id", m["n_words"].alias("n_words"), m["word_chars"].alias("word_chars"), m["n_symbols"].alias("n_symbols"),
        m["lines"]["again"].cast("long").alias("n_dup_lines"), m["n_repeat_words"].alias("n_repeat_words"),
        failed.alias("base_failed"), (~failed & passes(m, rules)).alias("kept"))


def keep_good(docs: DataFrame, rules=RULES, min_words: int = 50, max_repeat_percent: int = 50) -> DataFrame:
    """The rows of ``docs`` that :func:`judge` keeps, with their own columns, and those
    in scripts without spaces whose characters amount to ``min_words``."""
    name = unused_name("measures", docs)
    m = F.col(name)
    failed = (_size_in_words(m) < min_words) | (100 * m["n_repeat_words"] > max_repeat_percent * m["n_words"])
    return measure(docs, name).where(~failed & passes(m, rules)).select(*docs.columns)
