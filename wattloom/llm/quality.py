"""Quality rules whose thresholds adapt to each language and source. Everything here runs in the JVM.

Each signal's distribution is summarised by a sketch of logarithmic bins (DDSketch; Masson, Rim and Lee, 2019). Its
quantiles have a bounded relative error, and sketches merge exactly by adding counts: across tasks, across crawls, and
from sources up to their language. A document fails a rule if it lies outside the Tukey fences of its group.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattloom.llm.support.batches import whole_text
from wattloom.llm.support.storage import materialize_result
from wattloom.operators.joins import lookup_join

RELATIVE_ERROR = 0.01
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_GAMMA = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
# Smaller values, including zero, are clamped to the lowest bin.
_MIN_SKETCH_VALUE = 1e-9


class QualityRule(NamedTuple):
    """A threshold on the ratio of two metric columns.

    `least_spread` is a lower bound on the interquartile range. Most clean documents have no symbols or repeats at all,
    and a range of zero would make a single occurrence an outlier.
    """

    name: str
    numerator: str
    denominator: str
    least_spread: float
    two_sided: bool = False

    @property
    def signal(self) -> Column:
        return F.try_divide(self.numerator, self.denominator)


RULES = (
    QualityRule("word_length", "word_chars", "n_words", 0.6, two_sided=True),
    QualityRule("symbols", "n_symbols", "word_chars", 0.01),
    QualityRule("capitals", "n_capitals", "word_chars", 0.06),
    QualityRule("non_letters", "n_non_letters", "word_chars", 0.07),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", 0.12),
    QualityRule("repeats", "n_repeat_words", "n_words", 0.09),
)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    *,
    fence: float = 3.0,
    min_documents: int = 100,
) -> DataFrame:
    """Return the `compute_text_metrics` columns for each row, plus its `failed_rules` and a `kept` flag.

    A null text has no words, so it fails the base rule like an empty one. A null `lang` or `source` forms its own
    group. Duplicate rows are each counted and get the same result, and null ids pass through. Thresholds are
    inclusive. Empty input returns no rows.
    """
    metrics_df = materialize_result(compute_text_metrics(docs))
    thresholds = compute_thresholds(
        build_sketches(metrics_df, rules),
        rules,
        fence=fence,
        min_documents=min_documents,
    )
    return apply_thresholds(metrics_df, materialize_result(thresholds), rules)


def filter_documents(docs: DataFrame, quality_df: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose id is marked `kept` in `quality_df`. Rows with a null id are dropped."""
    return docs.join(quality_df.where("kept").select("doc_id"), "doc_id", "left_semi")


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Compute word, character and line counts for each text, keeping its `doc_id`, `lang` and `source`.

    Words are separated by ASCII whitespace. Blank lines are ignored. `n_repeat_words` counts the words covered by a
    repeated 8-gram. `base_failed` flags texts too short or repetitive to be evaluated against group thresholds.
    """
    text = F.col("text")
    tokenized_df = docs.select("doc_id", "lang", "source", whole_text()).withColumns(
        {
            "words": F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0),
            "lines": F.filter(
                F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)
            ),
        }
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_covered_words(F.col("repeat_starts")),
        "n_lines": F.size("lines"),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_non_letters": F.regexp_count(text, F.lit(r"[^\p{L}\s\p{M}]")),
    }
    metrics_df = _with_repeat_starts(tokenized_df).select(
        "doc_id",
        "lang",
        "source",
        *(count.cast("long").alias(name) for name, count in counts.items()),
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return metrics_df.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )


def _with_repeat_starts(df: DataFrame) -> DataFrame:
    """Add the sorted start offsets of repeated n-grams.

    A hash prefilter rules out most texts; the n-grams of the remaining texts are compared as strings.
    """
    words = F.col("words")
    hashes = F.col("hashes")
    ngrams = F.col("windows")
    ngram_count = F.greatest(F.size(words) - (REPEAT_WINDOW - 1), F.lit(0))

    df = df.withColumn("hashes", F.transform(words, lambda word: F.xxhash64(word)))
    width = 1
    while width < REPEAT_WINDOW:
        step = min(width, REPEAT_WINDOW - width)
        shifted = F.slice(hashes, step + 1, F.size(hashes))
        df = df.withColumn(
            "hashes",
            F.zip_with(hashes, shifted, lambda left, right: F.xxhash64(left, right)),
        )
        width += step

    def build_ngram(start: Column) -> Column:
        text = F.concat_ws(
            " ", *(F.get(words, start + offset) for offset in range(REPEAT_WINDOW))
        )
        return F.struct(text.alias("text"), start.alias("start"))

    def is_repeated(ngram: Column, idx: Column) -> Column:
        prev_text, next_text = (
            F.get(ngrams, idx + offset)["text"] for offset in (-1, 1)
        )
        return ngram["text"].eqNullSafe(prev_text) | ngram["text"].eqNullSafe(next_text)

    may_repeat = F.size(F.array_distinct(F.slice(hashes, 1, ngram_count))) < ngram_count
    sorted_ngrams = F.sort_array(
        F.transform(F.sequence(F.lit(0), ngram_count - 1), build_ngram)
    )
    df = df.withColumn("windows", F.when(may_repeat, sorted_ngrams))
    return df.withColumn(
        "repeat_starts", F.sort_array(F.filter(ngrams, is_repeated)["start"])
    )


def _count_covered_words(starts: Column) -> Column:
    next_starts = F.slice(starts, 2, F.size(starts))
    lengths = F.zip_with(
        starts,
        next_starts,
        lambda start, end: F.least(end - start, F.lit(REPEAT_WINDOW)),
    )
    return F.coalesce(
        F.aggregate(lengths, F.lit(0), lambda acc, length: acc + length), F.lit(0)
    )


def build_sketches(
    metrics_df: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Count the `documents` in each `bin` by `lang`, `source` and `rule`, excluding those that fail the base rule."""
    signals = F.create_map(
        *(expr for rule in rules for expr in (F.lit(rule.name), rule.signal))
    )
    values_df = metrics_df.where("NOT base_failed").select(
        "lang", "source", F.explode(signals).alias("rule", "value")
    )
    bin_idx = F.ceil(
        F.log(F.greatest("value", F.lit(_MIN_SKETCH_VALUE))) / math.log(_GAMMA)
    )
    grouped = values_df.where("value IS NOT NULL").groupBy(
        "lang", "source", "rule", bin_idx.alias("bin")
    )
    return grouped.agg(F.count("*").alias("documents"))


def merge_sketches(*sketches: DataFrame) -> DataFrame:
    """Merge the sketches of several corpora by summing their bin counts."""
    grouped = reduce(DataFrame.unionByName, sketches).groupBy(
        "lang", "source", "rule", "bin"
    )
    return grouped.agg(F.sum("documents").alias("documents"))


def compute_quartiles(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Roll up sketches to `group_cols` and return `documents` and the `lower` and `upper` quartiles per `rule`."""
    merged_df = sketches.groupBy(*group_cols, "rule", "bin").agg(
        F.sum("documents").alias("documents")
    )
    window = Window.partitionBy(*group_cols, "rule")
    cdf = F.sum("documents").over(window.orderBy("bin")) / F.sum("documents").over(
        window
    )

    def quantile(fraction: float) -> Column:
        return F.pow(
            F.lit(_GAMMA), F.min(F.when(F.col("share") >= fraction, F.col("bin")))
        ) * (1 - RELATIVE_ERROR)

    grouped = merged_df.withColumn("share", cdf).groupBy(*group_cols, "rule")
    return grouped.agg(
        F.sum("documents").alias("documents"),
        quantile(0.25).alias("lower"),
        quantile(0.75).alias("upper"),
    )


def compute_thresholds(
    sketches: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    *,
    fence: float = 3.0,
    min_documents: int = 100,
) -> DataFrame:
    """Compute `<rule>_min` and `<rule>_max` by `lang` and `source`: `fence` interquartile ranges beyond the quartiles.

    A group with fewer than `min_documents` falls back to the quartiles of its language, then to those of the corpus.
    """
    stats = F.struct("documents", "lower", "upper")
    lang_key = _null_safe_join_key("lang").alias("language")
    group_df = compute_quartiles(sketches, ["lang", "source"]).select(
        "lang", "source", lang_key, "rule", stats.alias("own")
    )
    lang_df = compute_quartiles(sketches, ["lang"]).select(
        lang_key, "rule", stats.alias("wider")
    )
    global_df = compute_quartiles(sketches, []).select("rule", stats.alias("widest"))
    eligible = (
        F.when(F.col(level)["documents"] >= min_documents, F.col(level))
        for level in ("own", "wider")
    )
    joined = group_df.join(lang_df, ["language", "rule"]).join(
        F.broadcast(global_df), "rule"
    )
    resolved = joined.withColumn("chosen", F.coalesce(*eligible, "widest")).select(
        "lang", "source", "rule", "chosen.*"
    )

    agg_exprs = []
    for rule in rules:
        margin = fence * F.greatest(
            F.col("upper") - F.col("lower"), F.lit(rule.least_spread)
        )
        bounds = {
            "min": F.col("lower") - margin if rule.two_sided else F.lit(0.0),
            "max": F.col("upper") + margin,
        }
        is_rule = F.col("rule") == rule.name
        agg_exprs += [
            F.max(F.when(is_rule, bound)).alias(f"{rule.name}_{side}")
            for side, bound in bounds.items()
        ]
    return resolved.groupBy("lang", "source").agg(*agg_exprs)


def apply_thresholds(
    metrics_df: DataFrame, thresholds: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Add `failed_rules` and `kept`. Rows in a group without thresholds have no failed rules.

    The thresholds are broadcast if they are small enough; otherwise a shuffle join is used, with hot keys salted.
    """
    join_key = _null_safe_join_key("lang", "source")
    lookup_df = thresholds.withColumn("group", join_key).drop("lang", "source")
    joined = lookup_join(
        metrics_df.withColumn("group", join_key),
        lookup_df,
        ["group"],
        "left",
        spread_by=["doc_id"],
    )

    def check_rule(rule: QualityRule) -> Column:
        return F.when(
            ~rule.signal.between(F.col(f"{rule.name}_min"), F.col(f"{rule.name}_max")),
            F.lit(rule.name),
        )

    failed_rules = F.array_compact(F.array(*map(check_rule, rules)))
    is_valid = ~F.col("base_failed") & (F.size(failed_rules) == 0)
    return joined.select(
        *metrics_df.columns, is_valid.alias("kept"), failed_rules.alias("failed_rules")
    )


def _null_safe_join_key(*columns: str) -> Column:
    """Build a composite join key in which nulls compare equal."""
    return F.to_json(F.array(*(F.col(name).cast("string") for name in columns)))
