"""What each quality filter removes, in every order in which the filters could run.

A document fails some set of the five filters, and that set alone decides where
it is removed. So every text is read once, documents are counted in cells (one
for each part of the corpus and set of failed filters, at most 32 a part), and
all orders are worked out on the cells: a recursive query starts from the empty
prefix, extends every prefix by each filter that it doesn't hold yet, and
carries the bits of the filters applied so far. A prefix stands for all the
orders that begin with it, so 325 steps a part cover all 120 orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmetrics.llm.expressions import let
from tickmetrics.llm.tables import saved
from tickmetrics.sources.tables import read_table

#: Characters that part words.
SPACES = " \t\n\x0b\x0c\r"
#: The filters' letters and bits.
BITS = {"A": 1, "B": 2, "C": 4, "D": 8, "E": 16}

STEPS_SQL = """
WITH RECURSIVE filters(letter, bit) AS (VALUES ('A', 1), ('B', 2), ('C', 4), ('D', 8), ('E', 16)),
steps(part, prefix, step, letter, applied, counts) AS (
  SELECT part, '', 0, '', 0, named_struct('kept', 0L, 'removed', 0L, 'redundant', 0L, 'unique_fails', 0L,
                                          'good_lost', 0L, 'toxic_lost', 0L)
  FROM {cells}
  UNION ALL
  SELECT s.part, concat(s.prefix, f.letter), s.step + 1, f.letter, s.applied | f.bit,
         aggregate(c.cells,
           named_struct('kept', 0L, 'removed', 0L, 'redundant', 0L, 'unique_fails', 0L, 'good_lost', 0L, 'toxic_lost', 0L),
           (t, x) -> named_struct(
             'kept', t.kept + if(x.failed & (s.applied | f.bit) = 0, x.n, 0L),
             'removed', t.removed + if(x.failed & f.bit <> 0 AND x.failed & s.applied = 0, x.n, 0L),
             'redundant', t.redundant + if(x.failed & f.bit <> 0 AND x.failed & s.applied <> 0, x.n, 0L),
             'unique_fails', t.unique_fails + if(x.failed = f.bit, x.n, 0L),
             'good_lost', t.good_lost + if(x.failed & f.bit <> 0 AND x.failed & s.applied = 0, x.good, 0L),
             'toxic_lost', t.toxic_lost + if(x.failed & f.bit <> 0 AND x.failed & s.applied = 0, x.toxic, 0L)))
  FROM steps s JOIN filters f ON s.applied & f.bit = 0 JOIN {cells} c ON s.part = c.part
)
SELECT part, prefix, step, letter, counts.* FROM steps WHERE step > 0 LIMIT ALL
"""


def failed_by_text(text: Column) -> Column:
    """Bits of the filters A to D that a text fails; E needs the other texts.

    A: under 200 words. B: fewer than half of the words are different. C: over
    2 percent of the characters are A to Z. D: holds one of ``#$%&*|``.
    """
    # A text without words splits into one empty word, which fails and passes the same filters as none.
    words = F.split(F.btrim(text, F.lit(SPACES)), r"[\x20\x09-\x0D]+")
    counted = let(words, lambda w: F.struct(F.size(w).alias("n"), F.size(F.array_distinct(w)).alias("distinct")))
    by_words = let(
        counted,
        lambda c: F.when(c["n"] < 200, BITS["A"]).otherwise(0)
        + F.when(100 * c["distinct"] < 50 * c["n"], BITS["B"]).otherwise(0),
    )
    capitals = 100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.char_length(text)
    return by_words + F.when(capitals, BITS["C"]).otherwise(0) + F.when(text.rlike("[#$%&*|]"), BITS["D"]).otherwise(0)


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, cells``: for each source the documents that fail each set of filters, and how many are good or toxic.

    Filter E fails a text that a smaller ``doc_id`` has, wherever in the table
    that is. Rows without an id fail it never and make no other row fail it.
    """
    text = F.coalesce("text", F.lit(""))
    read = docs.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), failed_by_text(text).alias("failed"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    )
    read = saved(read, "audit-texts")
    # Joined by digest and id: however many copies a text has, one row of each meets its first one.
    firsts = read.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    known = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    rows = read.join(firsts, ["digest", "doc_id"], "left").join(known, "doc_id", "left")
    copy = F.col("first").isNull() & F.col("doc_id").isNotNull()
    cells = rows.groupBy("part", (F.col("failed") + F.when(copy, BITS["E"]).otherwise(0)).alias("failed")).agg(
        F.count("*").alias("n"), F.count(F.when(F.col("quality") == 1, 1)).alias("good"),
        F.count(F.when(F.col("toxic") == 1, 1)).alias("toxic"),
    )
    return cells.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("cells"))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step, with what the step keeps and removes.

    ``docs`` has ``doc_id, text, source``, ``labels`` has ``doc_id, quality,
    toxic``; other columns are ignored. A part is a source; null and empty ones
    are one part. ``filter_order`` is one of the 120 orders of ``ABCDE`` and
    ``step`` a place in it, from 1. ``kept`` documents are left after the step
    and ``removed`` ones fail it first; ``redundant`` ones fail it too, but were
    removed before. ``unique_fails`` fail no other filter. ``good_lost`` and
    ``toxic_lost`` are removed ones with those labels; of several labels for an
    id the largest counts. ``shapley`` is what the step's filter removes, summed
    over all orders. Null texts are empty ones. Rows repeated under one id count
    as often. An empty table gives no rows.
    """
    spark = docs.sparkSession
    cells = saved(failure_cells(docs, labels), "audit-cells")
    steps = saved(spark.sql(STEPS_SQL, cells=cells), "audit-steps")
    orders = steps.where("step = 5").select("part", F.col("prefix").alias("filter_order"))
    places = F.explode(F.sequence(F.lit(1), F.lit(len(BITS)))).alias("step")
    orders = orders.select("part", "filter_order", places)
    orders = orders.withColumn("prefix", F.expr("substring(filter_order, 1, step)"))
    rows = orders.join(steps.drop("step"), ["part", "prefix"])
    shares = rows.groupBy("part", "letter").agg(F.sum("removed").alias("shapley"))
    return rows.join(shares, ["part", "letter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five filters over the ``documents`` table, with the losses that the ``labels`` table shows."""
    return audit_filters(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


# The same result in DuckDB SQL, document by document.
DOCUMENT_FILTER_AUDIT_SQL = r"""
WITH texts AS (
  SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS t,
         list_filter(regexp_split_to_array(coalesce(text, ''), '[\x20\x09-\x0D]+'), lambda w: w <> '') AS words
  FROM documents
), firsts AS (SELECT t, min(doc_id) AS first FROM texts GROUP BY t
), failed AS (
  SELECT part, l.quality, l.toxic, {'A': len(words) < 200, 'B': 100 * len(list_distinct(words)) < 50 * len(words),
         'C': 100 * length(regexp_replace(t, '[^A-Z]', '', 'g')) > 2 * length(t),
         'D': regexp_matches(t, '[#$%&*|]'), 'E': doc_id > first} AS f
  FROM texts JOIN firsts USING (t) LEFT JOIN labels l USING (doc_id)
), fails AS (
  SELECT part, quality, toxic, concat(CASE WHEN f.A THEN 'A' ELSE '' END, CASE WHEN f.B THEN 'B' ELSE '' END,
         CASE WHEN f.C THEN 'C' ELSE '' END, CASE WHEN f.D THEN 'D' ELSE '' END, CASE WHEN f.E THEN 'E' ELSE '' END) AS f
  FROM failed
), letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x
), orders AS (
  SELECT concat(a.x, b.x, c.x, d.x, e.x) AS filter_order FROM letters a, letters b, letters c, letters d, letters e
  WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5
), steps AS (
  SELECT filter_order, step, filter_order[step] AS letter, filter_order[1:step - 1] AS before
  FROM orders, (SELECT unnest([1, 2, 3, 4, 5]) AS step) s
), counted AS (
  SELECT part, filter_order, step, letter,
         count(*) FILTER (translate(f, before || letter, '') = f) AS kept,
         count(*) FILTER (contains(f, letter) AND translate(f, before, '') = f) AS removed,
         count(*) FILTER (contains(f, letter) AND translate(f, before, '') <> f) AS redundant,
         count(*) FILTER (f = letter) AS unique_fails,
         count(*) FILTER (contains(f, letter) AND translate(f, before, '') = f AND quality = 1) AS good_lost,
         count(*) FILTER (contains(f, letter) AND translate(f, before, '') = f AND toxic = 1) AS toxic_lost
  FROM fails, steps GROUP BY ALL
)
SELECT part, filter_order, CAST(step AS INTEGER) AS step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       CAST(sum(removed) OVER (PARTITION BY part, letter) AS BIGINT) AS shapley
FROM counted
"""
