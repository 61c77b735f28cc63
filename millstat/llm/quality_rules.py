"""Quality rules for documents whose cut-offs follow each language and source.

Two rules are fixed: a document with too few words, or made mostly of repeated
three-word windows, goes. The other measures have no universal cut-off: code
has more symbols than news. For them every (language, source) group gets a
mergeable quantile sketch, the sketches of a language are merged into one for
the whole language, and a document goes only when a measure lies far outside
the usual range of both. The language also tells how much its documents differ at
least, as quartiles often coincide. A few symbols or repeated lines are chance in
a short text, so up to three of them above the usual never reject it.

Defined results for odd input: a null or blank text has no words and is
rejected; null languages and sources are groups of their own; repeated rows are
judged one by one; an empty table gives no rows. Columns of the input keep
their values, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millstat.llm.storage import stored

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"
# Each adaptive measure is a count over a size.
MEASURES = {"symbol_share": ("n_symbols", "word_chars"), "dup_line_share": ("n_dup_lines", "n_lines"), "mean_word": ("word_chars", "n_words")}
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _repeat_words(windows: str) -> Column:
    """Words inside windows that occur twice or more, from the windows' (hash, place) pairs in sorted order."""
    rest = F.slice(windows, 2, F.greatest(F.size(windows), F.lit(1)))
    return F.zip_with(windows, rest, lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))


def text_counts(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts of ``COUNTS`` and ``n_lines`` for every whole text; all other columns are kept."""
    body = F.coalesce(F.col(text), F.lit(""))
    trimmed = F.btrim(body, F.lit(" \t\n\x0b\f\r"))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE + "+"))
    lines = F.filter(F.split(body, "\n"), lambda line: F.btrim(line, F.lit(" \t\x0b\f\r")) != "")
    step = documents.select(
        "*", F.transform(words, lambda w: F.xxhash64(w)).alias("_words"), lines.alias("_lines"),
        F.length(F.translate(body, " \t\n\x0b\f\r", "")).cast("long").alias("word_chars"),
        (F.length(body) - F.length(F.translate(body, SYMBOLS, ""))).cast("long").alias("n_symbols"))
    count = F.greatest(F.size("_words") - 2, F.lit(0))
    triples = F.arrays_zip(F.slice("_words", 1, count).alias("a"), F.slice("_words", 2, count).alias("b"),
                           F.slice("_words", 3, count).alias("c"))
    step = step.select(
        "*", F.size("_words").cast("long").alias("n_words"), F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.transform(triples, lambda t: F.xxhash64(t["a"], t["b"], t["c"])).alias("_hashes"))
    # Most short texts repeat no window: only the others are sorted.
    repeats = F.size(F.array_distinct("_hashes")) < F.size("_hashes")
    pairs = F.sort_array(F.transform("_hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    step = step.drop("_words", "_lines").withColumn("_windows", F.when(repeats, pairs))
    found = F.flatten(F.filter(_repeat_words("_windows"), lambda p: p.isNotNull()))
    step = step.drop("_hashes").withColumn("_places", F.sort_array(F.array_distinct(found)))
    after = F.concat(F.slice("_places", 2, F.greatest(F.size("_places"), F.lit(1))), F.array(F.lit(2 ** 31 - 1)))
    gaps = F.zip_with("_places", after, lambda a, b: F.least(F.lit(3), b - a))
    return step.withColumn("n_repeat_words", F.coalesce(
        F.aggregate(gaps, F.lit(0).cast("long"), lambda a, b: a + b), F.lit(0))).drop("_windows", "_places")


def group_limits(counted: DataFrame) -> DataFrame:
    """The quartiles and the least and greatest usual value of each measure per (lang, source), from merged quantile sketches."""
    groups = counted.groupBy("lang", "source").agg(
        *[F.kll_sketch_agg_double(measure(name)).alias(name) for name in MEASURES])
    langs = groups.groupBy("lang").agg(*[F.kll_merge_agg_double(name).alias(f"all_{name}") for name in MEASURES])
    both = groups.withColumnRenamed("lang", "_lang").join(langs, F.col("_lang").eqNullSafe(F.col("lang"))).drop("_lang")

    def quantile(sketch: str, rank: float) -> Column:
        return F.kll_sketch_get_quantile_double(sketch, F.lit(rank))

    def bound(sketch: str, name: str, side: int) -> Column:
        low, high = quantile(sketch, 0.25), quantile(sketch, 0.75)
        least_spread = quantile(f"all_{name}", 0.9) - quantile(f"all_{name}", 0.5)
        return (high if side > 0 else low) + side * 3 * F.greatest(high - low, least_spread)

    sides = [(-1, "low", 0.25, F.least), (1, "high", 0.75, F.greatest)]
    return both.select("lang", "source", *[
        column for name in MEASURES for side, label, rank, pick in sides for column in (
            pick(bound(name, name, side), bound(f"all_{name}", name, side)).alias(f"{label}_{name}"),
            pick(quantile(name, rank), quantile(f"all_{name}", rank)).alias(f"{label}_quartile_{name}"))])


def measure(name: str) -> Column:
    """One adaptive measure of a counted document."""
    return F.coalesce(F.try_divide(*map(F.col, MEASURES[name])), F.lit(0.0))


def quality_verdicts(documents: DataFrame, carry: list[str] | None = None, min_words: int = 50,
                     max_repeat_percent: int = 50) -> DataFrame:
    """Judge every document: row (a struct of the columns ``carry``, default all), COUNTS, base_failed, kept."""
    rows = documents.select(F.struct(*(carry or documents.columns)).alias("row"), "text", "lang", "source")
    counted = stored(text_counts(rows).drop("text"), "text-counts")
    limits = stored(group_limits(counted), "quality-limits").withColumnsRenamed({"lang": "_lang", "source": "_source"})
    judged = counted.join(limits, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    usual = F.lit(True)
    for name in MEASURES:
        few = F.coalesce(F.try_divide(F.lit(3), F.col(MEASURES[name][1])), F.lit(0.0))
        usual &= measure(name).between(F.least(f"low_{name}", F.col(f"low_quartile_{name}") - few),
                                       F.greatest(f"high_{name}", F.col(f"high_quartile_{name}") + few))
    return judged.select("row", *COUNTS, failed.alias("base_failed"), (~failed & usual).alias("kept"))


def accepted_documents(documents: DataFrame) -> DataFrame:
    """The documents that pass, with their columns as they came."""
    return quality_verdicts(documents).where("kept").select("row.*")
