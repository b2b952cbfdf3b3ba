"""CSV records with line breaks inside quoted fields, read from many splits of one file.

Spark's own reader gives such a file to a single task.  Here, each split's
lines are read as text.  Whether a line starts a record depends on the quotes
of all lines before it, so every line is seen as a step between two states,
outside and inside a quoted field.  Steps are chained within a split first,
then over one row per split; after that every line knows its record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _ends_inside(text: F.Column) -> F.Column:
    """Whether text that begins outside a quoted field ends inside one; doubled quotes are already gone."""
    return F.regexp_replace(text, '(^|,)"[^"]*"(?=,|$)', "$1").rlike('(^|,)"')


def _last(value: F.Column, window) -> F.Column:
    return F.last(value, ignorenulls=True).over(window)


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Each line with its split, its place, and the state that the split's lines before it lead to.

    A step either ends in the same state from both (``fixed``), or keeps or
    flips the state.  The state before a line is therefore the last fixed one,
    or else the split's first, flipped as often as the steps since then say.
    """
    bare = F.replace(F.regexp_replace("value", "\r$", ""), F.lit('""'), F.lit(""))
    from_outside = _ends_inside(bare)
    from_inside = F.when(F.instr(bare, '"') == 0, True).otherwise(_ends_inside(F.regexp_replace(bare, '^[^"]*"', "")))
    raw = (spark.read.option("lineSep", "\n").text(path)
           .select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
                   F.monotonically_increasing_id().alias("at"), from_outside.alias("o"), from_inside.alias("i")))
    split = Window.partitionBy("file", "split").orderBy("at")
    before = split.rowsBetween(Window.unboundedPreceding, -1)
    flips = F.sum(F.when(F.col("o") & ~F.col("i"), 1).otherwise(0))
    steps = raw.withColumn("flips", flips.over(split) % 2 == 1)
    # A fixed state is noted as it would stand without the flips before it.
    steps = steps.withColumn("fixed", F.when(F.col("o") == F.col("i"), F.col("o") != F.col("flips")))
    return steps.select("value", "file", "split", "at", "fixed", "flips", _last(F.col("fixed"), before).alias("fixed_before"),
                        F.coalesce(F.lag("flips").over(split), F.lit(False)).alias("flips_before"))


def _starts(first_state: F.Column) -> F.Column:
    """Whether a line starts a record, given the state in which its split begins; blank lines start none."""
    inside = F.coalesce(F.col("fixed_before"), first_state) != F.col("flips_before")
    return ~inside & (F.trim(F.regexp_replace("value", "\r$", "")) != "")


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """(file, record): every CSV record of a headed file or folder as one text, headers left out.

    Fields are separated by commas; a quote inside a quoted field is doubled.
    Quotes inside a field that does not start with one are plain text.  Blank
    lines between records are skipped.  A quoted field that is never closed
    takes in the rest of its file, as in Spark's own reader.
    """
    lines = _lines(spark, path)
    outside, inside = F.lit(False), F.lit(True)
    ends = [f(F.when(_starts(state), F.col("at"))).alias(name)
            for state, names in ((outside, ("first_o", "last_o")), (inside, ("first_i", "last_i")))
            for f, name in zip((F.min, F.max), names)]
    splits = lines.groupBy("file", "split").agg(
        F.max_by(F.struct("flips", F.coalesce("fixed", "fixed_before").alias("fixed")), "at").alias("end"), *ends)
    file = Window.partitionBy("file").orderBy("split")
    before = file.rowsBetween(Window.unboundedPreceding, -1)
    whole = file.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    splits = splits.withColumn("flipped", F.sum(F.col("end.flips").cast("int")).over(file) % 2 == 1)
    # The state at a split's end is known without its start if any of its steps is fixed.
    splits = splits.withColumn("known", (F.col("end.fixed") != F.col("end.flips")) != F.col("flipped"))
    begins = F.coalesce(_last(F.col("known"), before), F.lit(False)) != F.coalesce(F.lag("flipped").over(file), F.lit(False))
    splits = splits.withColumn("begins", begins)
    last = F.when(F.col("begins"), F.col("last_i")).otherwise(F.col("last_o"))
    first = F.when(F.col("begins"), F.col("first_i")).otherwise(F.col("first_o"))
    splits = splits.withColumn("last", last).withColumn("first", first).select(
        "file", "split", "begins", _last(F.col("last"), before).alias("carried"),
        F.first("first", ignorenulls=True).over(whole).alias("header"))
    placed = lines.join(splits, ["file", "split"])
    so_far = Window.partitionBy("file", "split").orderBy("at")
    starts = F.when(_starts(F.col("begins")), F.col("at"))
    state = F.coalesce(F.col("fixed_before"), F.col("begins")) != F.col("flips_before")
    return (placed.withColumn("record", F.coalesce(_last(starts, so_far), F.col("carried")))
            .where((state | starts.isNotNull()) & (F.col("record") != F.col("header")))
            .groupBy("file", "record").agg(F.sort_array(F.collect_list(F.struct("split", "at", "value"))).alias("lines"))
            .select("file", F.regexp_replace(F.array_join("lines.value", "\n"), "\r$", "").alias("record")))
