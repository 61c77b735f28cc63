"""Deletes later copies of runs of lines that repeat within or across documents.

A repeated run has enough words if it holds a shortest run with enough words, and
such shortest runs cover it: those that begin at its lines, and those that end at
them. So for every line the shortest run from it and the shortest run up to it are
named by a hash of their lines, and of every name all copies but the first go. A
shortest run has no more lines than the least number of words, however long the
repeated passage is, and it counts wherever its first copy lies.

Defined results for odd input: a null text stays null; lines without words are
neither compared nor counted, and go with the run around them; "first" means the
least doc_id (a null one before all), then the least row; of repeated rows the
first keeps its lines; an empty table gives no rows. Columns of the input keep
their values, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from millstat.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"


def _repeated_runs(lines: DataFrame, min_words: int) -> DataFrame:
    """The stretches of lines covered by later copies of runs with enough words: uid, start, stop (line numbers)."""
    # Every line has a word, so both word positions grow from line to line.
    ahead = Window.partitionBy("uid").orderBy("before").rangeBetween(0, min_words - 1)
    back = Window.partitionBy("uid").orderBy("after").rangeBetween(1 - min_words, 0)
    line = F.struct("pos", "i", "before", "after")
    ends = lines.select("doc_id", "uid", *[
        F.struct(F.min(line).over(w).alias("first"), F.max(line).over(w).alias("last"),
                 F.xxhash64(F.collect_list("name").over(w)).alias("name")).alias(label) for label, w in (("ahead", ahead), ("back", back))])
    runs = ends.select("doc_id", "uid", F.explode(F.array("ahead", "back")).alias("run")).select(
        "doc_id", "uid", "run.name", F.col("run.first.pos").alias("pos"), F.col("run.last.pos").alias("end"),
        F.col("run.first.i").alias("start"), F.col("run.last.i").alias("stop"),
        (F.col("run.last.after") - F.col("run.first.before")).alias("words"))
    runs = stored(runs.where(F.col("words") >= min_words).drop("words"), "line-runs")
    place = F.struct("doc_id", "uid", "pos")
    copied = runs.groupBy("name").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first <> last")
    later = runs.join(copied.select("name", "first"), "name").where("uid <> first.uid or pos <> first.pos")
    # Runs that overlap or follow each other make one stretch.
    order = Window.partitionBy("uid").orderBy("pos", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    stretches = later.withColumn("new", F.coalesce(F.col("pos") > reached + 1, F.lit(True)).cast("int")).withColumn(
        "stretch", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return stretches.groupBy("uid", "stretch").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))


def without_repeated_lines(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """One row per document: row (a struct of its columns), text (what is left), n_lines, n_removed."""
    rows = stored(documents.select(F.struct(*documents.columns).alias("row"), F.monotonically_increasing_id().alias("uid")), "rows")
    split = F.split(F.col("row.text"), "\n")
    sized = F.transform(split, lambda line, i: F.struct(
        i.alias("i"), F.xxhash64(line).alias("name"), F.regexp_count(line, F.lit(WORD)).cast("long").alias("words")))
    lines = (rows.select(F.col("row.doc_id").alias("doc_id"), "uid", F.posexplode(F.filter(sized, lambda x: x["words"] > 0)).alias("pos", "line"))
             .select("doc_id", "uid", F.col("pos").cast("long").alias("pos"), "line.*"))
    after = F.sum("words").over(Window.partitionBy("uid").orderBy("pos"))
    lines = lines.select("doc_id", "uid", "pos", "i", (after - F.col("words")).alias("before"), after.alias("after"), "name")
    gone = stored(_repeated_runs(lines, min_words).groupBy(F.col("uid").alias("of")).agg(
        F.collect_list(F.struct("start", "stop")).alias("gone")), "removed-runs")

    def stays(line, i):
        return ~F.exists("gone", lambda run: i.between(run["start"], run["stop"]))

    joined = rows.join(gone, F.col("uid") == F.col("of"), "left")
    left = F.when(F.col("gone").isNull(), split).otherwise(F.filter(split, stays))
    return joined.select("row", left.alias("left"), F.size(split).alias("n_lines")).select(
        "row", F.array_join("left", "\n").alias("text"), F.greatest("n_lines", F.lit(0)).alias("n_lines"),
        F.greatest(F.col("n_lines") - F.size("left"), F.lit(0)).alias("n_removed"))


def deduplicated_documents(documents: DataFrame) -> DataFrame:
    """The documents with what is left of their texts; those that lost every word go."""
    result = without_repeated_lines(documents)
    lost = (F.col("n_removed") > 0) & (F.regexp_count("text", F.lit(WORD)) == 0)
    return result.where(~lost).select(*[F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in documents.columns])
