"""How the filters of a corpus interact: what each removes, in every order in which they could run."""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogline.sources.tables import output_dir, read_table, write_parquet

WORD_BREAKS = r"[\x20\x09-\x0D]+"
STEP = "array<struct<filter_order:string,step:int,letter:string,kept:boolean,removed:boolean,redundant:boolean>>"


def text_filters(text: Column) -> dict[str, Column]:
    """Failure conditions A to D of one text: short, repetitive, capitals, symbols."""
    words = F.array_remove(F.split(text, WORD_BREAKS), "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]", ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals > 2 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def _cells(documents: DataFrame, labels: DataFrame, part: str, filters: dict[str, Column], duplicates: str) -> DataFrame:
    """Document counts per part and set of failed filters, the duplicate filter included.

    Copies of a text fail the same other filters. So the rows with the smallest id
    of their text are counted apart, and all other rows fail the duplicate filter;
    no row has to meet the other copies of its text.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    failed = F.concat(*[F.when(condition, name).otherwise("") for name, condition in filters.items()])
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    rows = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col(part), F.lit("")).alias("part"),
        failed.alias("failed"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    ).join(marks, "doc_id", "left")
    marked = rows.select(
        F.coalesce("doc_id", F.lit(-(2**63))).alias("doc_id"),
        "part",
        "failed",
        "digest",
        F.coalesce(F.col("quality") == 1, F.lit(False)).alias("good"),
        F.coalesce(F.col("toxic") == 1, F.lit(False)).alias("toxic"),
    )
    kinds = ["part", "failed", "good", "toxic"]
    counted = marked.groupBy("doc_id", "digest", *kinds).agg(F.count(F.lit(1)).alias("n"))
    counted = write_parquet(counted, output_dir(documents.sparkSession, "filter-audit"))
    same = counted.groupBy("doc_id", "digest").agg(F.collect_list(F.struct(*kinds, "n")).alias("rows"))
    first = same.groupBy("digest").agg(F.min_by("rows", "doc_id").alias("rows")).select(F.inline("rows"))
    again = F.concat("failed", F.lit(duplicates))
    every = (
        counted.select("part", again.alias("failed"), "good", "toxic", "n")
        .unionByName(first.select("part", again.alias("failed"), "good", "toxic", (-F.col("n")).alias("n")))
        .unionByName(first)
    )
    return every.groupBy("part", "failed").agg(
        F.sum("n").alias("n"),
        F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("toxic"),
    )


def audit_filters(documents: DataFrame, labels: DataFrame, part: str = "source", filters: dict[str, Column] | None = None, duplicates: str = "E") -> DataFrame:
    """Per part of the corpus, order of the filters and step: the documents kept, removed and lost.

    ``filters`` gives a one-letter name and a failure condition on ``text`` for
    each filter, by default those of ``text_filters``. The filter named
    ``duplicates`` fails documents whose text a smaller doc_id has too, anywhere in
    the table. Columns: part, filter_order, step, and counts of documents that are
    kept after the step, removed in it, redundant (fail its filter but were removed
    earlier), unique_fails (fail no other filter), good_lost and toxic_lost
    (removed ones labelled so), and shapley (removals by the filter in all orders).

    Documents that fail the same filters share a cell, so a part has at most 32
    cells however many documents it holds. Each cell folds along every order, and
    the steps of all cells are added up.

    A null text is an empty one and a null part an empty string. A null id counts
    as smaller than others. Of several labels for one id, 1 wins. Repeated rows
    count each, and are no duplicates of each other. An empty table gives an empty
    result; other columns are ignored.
    """
    filters = text_filters(F.coalesce(F.col("text"), F.lit(""))) if filters is None else filters
    letters = [*filters, duplicates]
    orders = F.lit(["".join(order) for order in permutations(letters)])

    def fold(order: Column) -> Column:
        def apply(state: Column, step: Column) -> Column:
            letter = F.substring(order, step, 1)
            fails = F.contains(F.col("failed"), letter)
            result = F.struct(
                order.alias("filter_order"),
                step.alias("step"),
                letter.alias("letter"),
                (~fails & ~state["gone"]).alias("kept"),
                (fails & ~state["gone"]).alias("removed"),
                (fails & state["gone"]).alias("redundant"),
            )
            return F.struct((state["gone"] | fails).alias("gone"), F.concat(state["steps"], F.array(result)).alias("steps"))

        start = F.struct(F.lit(False).alias("gone"), F.array().cast(STEP).alias("steps"))
        return F.aggregate(F.sequence(F.lit(1), F.lit(len(letters))), start, apply, lambda state: state["steps"])

    cells = _cells(documents, labels, part, filters, duplicates).where("n > 0")
    steps = cells.select("part", "failed", "n", "good", "toxic", F.inline(F.flatten(F.transform(orders, fold))))

    def total(condition: str, count: str = "n") -> Column:
        return F.sum(F.when(F.expr(condition), F.col(count)).otherwise(0))

    sums = steps.groupBy("part", "filter_order", "step", "letter").agg(
        total("kept").alias("kept"),
        total("removed").alias("removed"),
        total("redundant").alias("redundant"),
        total("failed = letter").alias("unique_fails"),
        total("removed", "good").alias("good_lost"),
        total("removed", "toxic").alias("toxic_lost"),
    )
    in_all_orders = F.sum("removed").over(Window.partitionBy("part", "letter"))
    return sums.withColumn("shapley", in_all_orders).drop("letter")


def filter_audit_report(spark, data_dir: str) -> DataFrame:
    """Interaction of the five corpus filters per source, for all 120 orders."""
    return audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
