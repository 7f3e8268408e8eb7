"""Quality rules for documents as a cascade that stops at the first rule a document fails.

Each rule is a Boolean expression on a document, with an estimate of the steps that it
takes: the characters or words that it looks at. On a sample the cascade adds up the steps
of each rule and the documents that it rejects. Rules then run in the order of rejections
per step, so most bad documents meet a cheap and effective rule first and later rules
are not evaluated for them. Steps are counted rather than timed, and the sample is drawn by
hash, so every run has the same order. The order changes the time and the named
reason, never which documents are kept.

Everything is built-in column functions within one scan; nothing is shuffled but one row
of sums for each task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.columns import let
from ledgerlens.session import table_path

BLANKS = " \t\n\u000b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 3
SAMPLE_ROWS = 2_000
"""About so many rows are the sample for costs and rejections; the rules then judge every row."""


def split_words(text: Column) -> Column:
    """Words between white space; none for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")


def count_symbols(text: Column) -> Column:
    return F.length(F.regexp_replace(F.coalesce(text, F.lit("")), f"[^{SYMBOLS}]+", ""))


def count_repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n", -1), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def count_repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more in the text, first occurrences included.

    Each window becomes one integer, its position in the low bits and its hash in all
    others. Sorting brings equal windows together; their positions, sorted again, give
    the number of words that they cover.
    """
    return let(words, _repeated_words)


def _repeated_words(words: Column) -> Column:
    n = F.size(words)
    bits = F.length(F.bin(n))
    packed = F.transform(F.sequence(F.lit(0), n - WINDOW), lambda k: F.call_function(
        "shiftleft", F.xxhash64(*[F.get(words, k + i) for i in range(WINDOW)]), bits).bitwiseOR(k.cast("long")))

    def same(windows: Column, i: Column, j: Column) -> Column:
        # Out of range gives null, which is not the same.
        different = F.get(windows, i).bitwiseXOR(F.get(windows, j))
        return F.coalesce(F.call_function("shiftright", different, bits) == 0, F.lit(False))

    def places(windows: Column) -> Column:
        found = F.filter(windows, lambda w, i: (same(windows, i, i + 1)) | ((i > 0) & same(windows, i, F.greatest(i - 1, F.lit(0)))))
        low = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
        return F.array_sort(F.transform(found, lambda w: w.bitwiseAND(low)))

    def covered(at: Column) -> Column:
        return F.aggregate(at, F.struct(F.lit(0).cast("long").alias("n"), F.lit(-WINDOW).cast("long").alias("last")),
                           lambda a, p: F.struct((a["n"] + F.least(F.lit(WINDOW).cast("long"), p - a["last"])).alias("n"),
                                                 p.alias("last")), lambda a: a["n"])

    return F.when(n < WINDOW, F.lit(0).cast("long")).otherwise(
        let(F.sort_array(packed), lambda windows: let(places(windows), covered)))


def text_counts(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` and the counts that quality rules are about, one row for each row of ``docs``."""
    words = docs.select("doc_id", "text", split_words(F.col("text")).alias("words"))
    return words.select(
        "doc_id", "text", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        count_symbols(F.col("text")).cast("long").alias("n_symbols"),
        count_repeated_lines(F.col("text")).cast("long").alias("n_dup_lines"),
        count_repeated_words(F.col("words")).alias("n_repeat_words"))


@dataclass(frozen=True)
class Rule:
    """When a document is rejected, and about how many characters or words it takes to tell."""

    rejects: Column
    steps: Column


def standard_rules(n_words: Column, word_chars: Column, n_symbols: Column, n_dup_lines: Column,
                   n_repeat_words: Column, text: Column, counted: bool = False) -> dict[str, Rule]:
    """The rules by name.

    The counts may be columns that are there anyway (``counted``), so that only comparing
    them takes a step, or the expressions that compute them.
    """
    text = F.coalesce(text, F.lit(""))
    once, comparison = F.length(text), F.lit(1)
    lines = F.filter(F.split(text, "\n", -1), lambda x: F.btrim(x, F.lit(BLANKS)) != "")

    def most_lines(pattern: str) -> Column:
        return let(lines, lambda x: 10 * F.size(F.filter(x, lambda line: line.rlike(pattern))) > 9 * F.greatest(F.size(x), F.lit(1)))

    # Sorting the windows of a text takes more steps for each word the longer it is.
    sorting = once * F.log2(once + 2)
    return {
        "few_words": Rule(n_words < 50, comparison if counted else once),
        "repeated_words": Rule(100 * n_repeat_words > 50 * n_words, comparison if counted else sorting),
        "symbols": Rule(10 * n_symbols > n_words, comparison if counted else 2 * once),
        "word_length": Rule((word_chars < 2 * n_words) | (word_chars > 20 * n_words), comparison if counted else 2 * once),
        "repeated_lines": Rule(10 * n_dup_lines > 3 * F.size(F.split(text, "\n", -1)), once if counted else 2 * once),
        "shouting": Rule(2 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > F.length(text), once),
        "few_letters": Rule(2 * F.length(F.regexp_replace(text, r"[^\p{L}\p{M}]+", "")) < word_chars, 2 * once),
        "bullet_lines": Rule(most_lines(r"^\s*[-*\u2022\u2023\u25E6]"), 2 * once),
        "cut_off_lines": Rule(most_lines(r"(\.\.\.|\u2026)\s*$"), 2 * once),
    }


def order_rules(docs: DataFrame, rules: dict[str, Rule], sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Names of the rules, most rejections for each step first, as measured on a sample of ``docs``."""
    share = min(1.0, sample_rows / max(docs.count(), 1))
    drawn = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) < F.lit(int(share * (1 << 20)) + 1)
    sums = docs.where(drawn).agg(*[F.count_if(rule.rejects).alias(f"{name}_rejected") for name, rule in rules.items()],
                                 *[F.sum(rule.steps).alias(f"{name}_steps") for name, rule in rules.items()]).first()
    return sorted(rules, key=lambda name: (-sums[f"{name}_rejected"] / max(sums[f"{name}_steps"] or 0, 1), name))


def rejected_by(rules: dict[str, Rule], order: list[str]) -> Column:
    """Name of the first rule, in ``order``, that rejects a document; null if none does."""
    cascade = F
    for name in order:
        cascade = cascade.when(rules[name].rejects, F.lit(name))
    return cascade.otherwise(F.lit(None).cast("string"))


def text_rules() -> dict[str, Rule]:
    """The standard rules as expressions on the column ``text``, with all the work that each one takes."""
    text = F.col("text")
    words = split_words(text)
    return standard_rules(F.size(words), F.length(F.array_join(words, "")), count_symbols(text),
                          count_repeated_lines(text), count_repeated_words(words), text)


def filter_documents(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The rows of ``docs`` that pass the standard rules, unchanged; null and empty texts have too few words.

    Repeated rows are judged alike, and columns besides ``doc_id`` and ``text`` may have any name.
    """
    rules = text_rules()
    return docs.where(rejected_by(rules, order_rules(docs.select("doc_id", "text"), rules, sample_rows)).isNull())


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text counts of every document and whether it passes the quality rules.

    ``base_failed`` tells of the two rules on the number and the repetition of words. Only
    documents that pass these go through the cascade of the other rules.
    """
    counted = text_counts(spark.read.parquet(table_path(tables_dir, "documents")))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    rules = standard_rules(*[F.col(n) for n in names], F.col("text"), counted=True)
    base = ["few_words", "repeated_words"]
    order = base + order_rules(counted, {name: rule for name, rule in rules.items() if name not in base})
    return counted.select("doc_id", *names, (rules[base[0]].rejects | rules[base[1]].rejects).alias("base_failed"),
                          rejected_by(rules, order).alias("rejected_by")) \
        .withColumn("kept", F.col("rejected_by").isNull())
