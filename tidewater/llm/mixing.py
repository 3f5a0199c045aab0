"""Mix document sources to target weights by weighted fair queueing.

Each source is a queue of its documents in a shuffled order, passed through
up to ``most_copies`` times. A document copy finishes at the source's words so
far divided by the source's target, so every source is served at the speed
its target asks for. All copies are then put in order of their finish times,
and the mix ends where it has as many words as the budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.running import SLICE_ROWS, running_total, slices_for
from tidewater.llm.text import fresh_name
from tidewater.sources.store import written

#: How often a document can be in the mix.
MOST_COPIES = 3
_HASHES = float(1 << 64)


def n_words(text: str | Column) -> Column:
    """Runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def queue_place(doc_id: str, text: str) -> Column:
    """A document's place in the shuffled order of its source; the same in every run."""
    return F.xxhash64(doc_id, text)


def source_targets(sizes: DataFrame, cycle: tuple[int, ...] = (1, 2, 3), most_copies: int = MOST_COPIES) -> DataFrame:
    """``source``, ``source_size``, ``target``: each source's share of all words.

    Sources in code point order, null last, weigh ``cycle`` over and over. No
    target exceeds ``most_copies`` times its source's words; what is above goes
    to the other sources by weight, until none is above.

    Sources fill up in the order of their limit per weight, so running sums over
    that order give the level at which the filling ends. The table has one row
    per source.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weigh = F.element_at(F.array(*map(F.lit, cycle)), (place % len(cycle) + 1).cast("int"))
    limit = most_copies * F.col("source_size")
    filling = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, later = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    level = (F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum(limit).over(earlier), F.lit(0))) / F.sum("weight").over(later)
    levels = by_source.withColumn("weight", weigh).withColumn("level", level)
    # the first source that its limit does not stop sets the level of all; later ones compute a lower one
    level = F.max(F.when(F.col("level") * F.col("weight") <= limit, F.col("level"))).over(Window.partitionBy())
    return levels.withColumn("level", level).select(
        "source", "source_size", F.least(F.col("level") * F.col("weight"), limit.cast("double")).alias("target"))


def fair_mix(sizes: DataFrame, targets: DataFrame, *, most_copies: int = MOST_COPIES, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """``source``, ``copy``, ``last_place``: how far the mix gets in each pass through a source.

    ``sizes`` has one row per document: ``source``, ``size`` in words and its
    ``place`` in the source's order. The mix takes, in pass ``copy``, the
    documents up to ``last_place``. Documents without words take no part.
    Documents that share a place (repeated rows) are taken together.
    """
    some = sizes.where("size > 0").select("source", "size", "place")
    parts = slices_for(some.count(), slice_rows)
    part = F.floor((F.col("place").cast("double") / _HASHES + 0.5) * parts)
    queued = running_total(some, ["source"], part, ["place"], "size", "so_far")
    targets = targets.toDF("of", "source_size", "target")
    passes = queued.join(targets, F.col("source").eqNullSafe(F.col("of"))).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(most_copies))))
    finish = (F.col("so_far") + (F.col("copy") - 1) * F.col("source_size")) / F.col("target")
    passes = written(passes.select("source", "copy", "place", "size", finish.alias("finish")), "finish-times")
    budget = some.agg(F.sum("size").alias("budget"))
    served = running_total(passes, [], F.floor(F.col("finish") * parts * most_copies), ["finish"], "size", "served")
    taken = served.join(F.broadcast(budget), F.col("served") <= F.col("budget"))  # one row
    return written(taken.groupBy("source", "copy").agg(F.max("place").alias("last_place")), "mix")  # small: a join can broadcast it


def copies_taken(docs: DataFrame, mix: DataFrame, *, source: str = "source", place: Column, out: str = "copies") -> DataFrame:
    """Add how often each document is in the mix. Documents are not shuffled where the sources are few."""
    of, ends = fresh_name(docs, "_source"), fresh_name(docs, "_ends")
    passes = mix.groupBy(F.col("source").alias(of)).agg(F.collect_list("last_place").alias(ends))  # one a pass
    joined = docs.drop(out).join(passes, docs[source].eqNullSafe(passes[of]), "left")
    count = F.coalesce(F.size(F.filter(ends, lambda end: place <= end)), F.lit(0))
    return joined.withColumn(out, F.greatest(count, F.lit(0))).drop(of, ends)


def document_sizes(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """One narrow row per document, written out: its id, source, size and place in the queue."""
    return written(docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), n_words(text).alias("size"),
                               queue_place(doc_id, text).alias("place")), "document-sizes")


def mixed_documents(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                    most_copies: int = MOST_COPIES) -> DataFrame:
    """The documents of the mix, each as often as it is taken; columns stay as they are.

    Null and empty texts have no words and are left out. A table without
    words gives no rows.
    """
    sizes = document_sizes(docs, doc_id=doc_id, text=text, source=source)
    mix = fair_mix(sizes, source_targets(sizes, most_copies=most_copies), most_copies=most_copies)
    copies = fresh_name(docs, "_copies")
    taken = copies_taken(docs, mix, source=source, place=queue_place(doc_id, text), out=copies)
    has_words = n_words(text) > 0
    return taken.where((F.col(copies) > 0) & has_words).withColumn(
        copies, F.explode(F.sequence(F.lit(1), F.col(copies)))).select(*docs.columns)
