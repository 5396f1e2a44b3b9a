"""Removes passages that repeat across a corpus, found as runs of three lines.

Every run of three consecutive lines is hashed; runs overlap, so each line
takes part in up to three. Of the runs that occur more than once, the first
occurrence stays, by document id and place; all lines that later occurrences
cover are removed. Everything is built from DataFrame expressions, and only
hashes and places are shuffled to find the runs.

A text shorter than three lines is one run. Lines covered one after another are
one passage, and passages with little text, such as three short headings, are
left alone; a long list of short lines is not. A text that is covered entirely becomes
empty; null texts stay null. Each row counts by itself: of rows that share an id the
earlier in the table comes first, and null ids come before all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.rows import numbered
from tillroll.session import stored

RUN = 3
#: A line ends with its newline. Where passages are pasted into running text, a sentence makes the better line.
NEWLINES = r"(?<=\n)"
SENTENCES = r"(?<=\n)|(?<=[.!?] )"


def without_repeated_lines(docs: DataFrame, id_column: str, text_column: str, line_end: str = NEWLINES, least_chars: int = 80) -> DataFrame:
    """``docs``, a table read from files, with repeated lines removed from the text, and their number as ``lines_removed``.

    ``line_end`` is a pattern for the places between lines; ``least_chars`` is
    the text that a repeated passage must have to be removed. An earlier column
    ``lines_removed`` is replaced.
    """
    docs, row = numbered(docs.drop("lines_removed"))
    lines = F.split(text_column, line_end)
    texts = docs.where(F.col(text_column).isNotNull())
    runs = texts.select(F.col(id_column).alias("id"), F.col(row).alias("row"), F.posexplode(_runs(lines)).alias("at", "run"))
    runs = stored(runs, "line-runs")
    # Stored before the joins, so that Spark can split the runs that are in very many texts.
    # Repeated runs and covered lines grow with the corpus, so neither is broadcast at any size.
    firsts = runs.groupBy("run").agg(F.min(F.struct("id", "row", "at")).alias("first"), F.count(F.lit(1)).alias("times"))
    firsts = stored(firsts.where("times > 1").drop("times"), "repeated-runs")
    later = runs.join(firsts.hint("merge"), "run").where(F.struct("id", "row", "at") > F.col("first")).select("row", "at")
    # Runs that overlap or touch are one passage.
    in_order = Window.partitionBy("row").orderBy("at")
    apart = F.coalesce(F.col("at") - F.lag("at").over(in_order) > RUN, F.lit(False)).cast("int")
    passages = later.withColumn("apart", apart).withColumn("passage", F.sum("apart").over(in_order))
    passages = passages.groupBy("row", "passage").agg(F.min("at").alias("start"), (F.max("at") + RUN).alias("stop"))
    covered, rest = f"{row}_covered", f"{row}_rest"
    later = passages.groupBy(F.col("row").alias(row)).agg(F.collect_list(F.struct("start", "stop")).alias(covered))

    joined = docs.join(stored(later, "covered-lines").hint("merge"), row, "left")
    # Held in a one-element array, so that the text is cut into lines once.
    held = F.array(F.struct(lines.alias("lines"), F.col(covered).alias("covered")))
    cut = F.when(F.col(covered).isNotNull(), F.transform(held, lambda h: _without_covered(h, least_chars))[0])
    return (
        joined.withColumn(rest, cut)
        .withColumn("lines_removed", F.coalesce(f"{rest}.removed", F.lit(0)))
        .withColumn(text_column, F.when(F.col(covered).isNotNull(), F.col(f"{rest}.text")).otherwise(F.col(text_column)))
        .drop(row, covered, rest)
    )


def _without_covered(held: Column, least_chars: int) -> Column:
    chars = lambda p: F.aggregate(F.slice(held["lines"], p["start"] + 1, p["stop"] - p["start"]), F.lit(0), lambda n, x: n + F.length(x))
    long_enough = F.filter(held["covered"], lambda p: chars(p) >= least_chars)
    covered = F.flatten(F.transform(long_enough, lambda p: F.sequence(p["start"], p["stop"] - 1)))
    places = F.sequence(F.lit(0), F.size(held["lines"]) - 1)
    kept = F.transform(F.array_except(places, covered), lambda i: F.get(held["lines"], i))
    return F.struct(F.array_join(kept, "").alias("text"), (F.size(held["lines"]) - F.size(kept)).alias("removed"))


def _runs(lines: Column) -> Column:
    """A hash for each run of lines."""
    hashed = F.transform(lines, lambda x: F.xxhash64(F.trim(x, F.lit(" \n"))))
    starts = lambda codes: F.sequence(F.lit(0), F.greatest(F.size(codes) - RUN, F.lit(0)))
    run = lambda codes: F.transform(starts(codes), lambda i: F.xxhash64(*[F.get(codes, i + k) for k in range(RUN)]))
    # Held in a one-element array, so that the lines are hashed once.
    return F.flatten(F.transform(F.array(hashed), run))
