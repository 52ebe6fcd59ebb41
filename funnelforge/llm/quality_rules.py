"""Rule-based quality filter: a table of thresholds compiled into one projection.

Everything is a built-in Spark expression.  :func:`text_measures` derives the
counts of each text, ``RULES`` bounds ratios of these counts, and
:func:`apply_rules` compiles the table into one projection.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelforge.llm.words import SEPARATORS, words

SYMBOLS = "#*$%&|<>"

#: Labels of the languages that ``STOP_WORDS`` covers, without region.
STOP_WORD_LANGUAGES = ("en", "eng", "de", "deu", "ger", "fr", "fra", "fre", "es", "spa")
#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in a is that it for was on with as be this are by from at or an "
    "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine "
    "de la le et les des en un une du est que dans pour qui au sur par pas avec "
    "de la que el en y a los del se las por un para con no una su al lo"
)


@dataclass(frozen=True)
class Rule:
    """``part / whole`` must lie within [least, most]; texts where ``whole`` is 0 pass."""

    name: str
    part: str
    whole: str
    least: float | None = None
    most: float | None = None


#: Bounds that ordinary prose of any length keeps well inside.
RULES = (
    Rule("word_length", "word_chars", "n_words", least=2.0, most=20.0),
    Rule("symbols", "n_symbols", "n_words", most=0.5),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", most=0.5),
    Rule("stop_words", "n_stop_words", "n_covered_words", least=0.02),
    Rule("unfinished_lines", "n_ellipsis_lines", "n_lines", most=0.5),
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_PREFIX = "__quality_"


def text_measures(docs: DataFrame, text: str = "text", language: str | None = None) -> DataFrame:
    """``docs`` with a struct column ``__quality_measures`` of counts over the whole text.

    ``n_repeat_words`` counts words inside any three-word window that occurs
    twice or more.  Windows are sorted by hash together with their position,
    so a repeated window stands beside its twin; the cost is n log n for a
    text of n words.  Null texts count as empty.  ``n_covered_words`` is the
    number of words if the column ``language`` names a language whose stop
    words are known, or if there is no such column, and else 0.
    """
    t = F.coalesce(F.col(text), F.lit(""))
    words_col, lines_col, windows_col = (F.col(_PREFIX + x) for x in ("words", "lines", "windows"))
    staged = docs.withColumns(
        {
            _PREFIX + "words": words(t),
            _PREFIX + "lines": F.filter(F.split(t, "\n"), lambda x: F.translate(x, SEPARATORS, "") != ""),
        }
    )
    n = F.size(words_col)

    def window(i: Column) -> Column:
        return F.struct(F.xxhash64(*[F.get(words_col, i + k) for k in range(3)]).alias("h"), i.alias("i"))

    staged = staged.withColumn(
        _PREFIX + "windows", F.when(n >= 3, F.array_sort(F.transform(F.sequence(F.lit(0), n - 3), window)))
    )

    def has_twin(x: Column, i: Column) -> Column:  # null, and so false, beyond either end
        return (F.get(windows_col, i + 1)["h"] == x["h"]) | (F.get(windows_col, i - 1)["h"] == x["h"])

    starts = F.transform(F.filter(windows_col, has_twin), lambda x: x["i"])
    covered = F.size(F.array_distinct(F.flatten(F.transform(starts, lambda i: F.array(i, i + 1, i + 2)))))
    stop_words = sorted(set(STOP_WORDS.split()))
    known = F.lit(True)
    if language is not None:
        known = F.lower(F.regexp_extract(F.col(language), "^\\s*([A-Za-z]*)", 1)).isin(*STOP_WORD_LANGUAGES)
    measures = {
        "n_words": n,
        "n_covered_words": F.when(known, n).otherwise(0),
        "word_chars": F.length(F.translate(t, SEPARATORS, "")),
        "n_symbols": F.length(t) - F.length(F.translate(t, SYMBOLS, "")),
        "n_lines": F.size(lines_col),
        "n_dup_lines": F.size(lines_col) - F.size(F.array_distinct(lines_col)),
        "n_repeat_words": F.when(n >= 3, covered).otherwise(0),
        "n_stop_words": F.size(F.filter(words_col, lambda w: F.lower(w).isin(stop_words))),
        "n_ellipsis_lines": F.size(F.filter(lines_col, lambda x: F.rtrim(x).endswith("...") | F.rtrim(x).endswith("…"))),
    }
    struct = F.struct(*[v.cast("long").alias(k) for k, v in measures.items()])
    return staged.withColumn(_PREFIX + "measures", struct).drop(*[_PREFIX + x for x in ("words", "lines", "windows")])


def _within(rule: Rule, measures: Column) -> Column:
    part, whole = measures[rule.part], measures[rule.whole]
    kept = F.lit(True)
    if rule.least is not None:
        kept &= part >= rule.least * whole
    if rule.most is not None:
        kept &= part <= rule.most * whole
    return kept | (whole == 0)


def apply_rules(
    docs: DataFrame,
    rules: tuple[Rule, ...] = RULES,
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
    text: str = "text",
    into: str = "quality",
    language: str | None = None,
) -> DataFrame:
    """``docs`` plus a struct ``into``: the counts, ``base_failed``, ``failed_rules`` and ``kept``.

    ``base_failed`` marks texts under ``min_words`` words or with more than
    ``max_repeat_percent`` percent of their words in repeated windows.  A null
    or empty text fails it.  With a column ``language``, the stop-word rule
    judges only texts that it labels with a language of the list; texts in
    other languages, and those without a label, pass it.  Rows are judged one by one: repeated rows get the
    same verdict, an empty table gives an empty one, and a column of the input
    already called ``into`` is replaced.
    """
    m = F.col(_PREFIX + "measures")
    base_failed = (m["n_words"] < min_words) | (100 * m["n_repeat_words"] > max_repeat_percent * m["n_words"])
    failed = F.array_compact(F.array(*[F.when(~_within(r, m), F.lit(r.name)) for r in rules])) if rules else F.array().cast("array<string>")
    names = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_stop_words", "n_ellipsis_lines"]
    verdict = F.struct(
        *[m[n].alias(n) for n in names],
        base_failed.alias("base_failed"),
        failed.alias("failed_rules"),
        (~base_failed & (F.size(failed) == 0)).alias("kept"),
    )
    # Always true, but not to the optimizer: else it would copy all of the above into a filter on the verdict, again and again.
    verdict = F.when(F.spark_partition_id() >= 0, verdict)
    return text_measures(docs, text, language).withColumn(into, verdict).drop(_PREFIX + "measures")
