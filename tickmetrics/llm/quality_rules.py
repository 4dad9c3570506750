"""Quality rules: fixed limits on repetition and length, then robust multivariate
outliers per language and source. Built-in Spark functions only.

The second rule estimates each group's centre and covariance from the half of
its documents that lie closest together (minimum covariance determinant), so
junk does not widen the estimate it is judged by. Documents of small groups are
judged by the estimate of their language, or else by that of all documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations_with_replacement
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmetrics.llm.expressions import let
from tickmetrics.llm.tables import saved
from tickmetrics.sources.tables import read_table

#: Statistics of the outlier rule, each smoothed by a typical text of SMOOTHING words
#: so that short texts don't stand out by chance: name, typical value, least spread.
FEATURES = (("word_length", 6.0, 0.25), ("capitals", 0.03, 0.02), ("marks", 0.03, 0.02), ("symbols", 0.0, 0.05))
SMOOTHING = 40
#: Share of a group's documents that its estimate rests on, and refinement steps.
CORE_SHARE = 0.5
STEPS = 3
#: Squared Mahalanobis distance from which a document is rejected.
CUTOFF = 60.0
#: Groups with fewer documents have no estimate of their own.
LEAST_GROUP = 20
#: What documents are pooled by. Each is judged by the first pool that has an estimate; the last always has one.
POOLS = (("lang", "source"), ("lang",), ())
WINDOW = 5


def repeated_words(words: Column) -> Column:
    """Words inside 5-word windows that occur more than once in the text."""

    def covered(starts: Column) -> Column:
        steps = F.transform(
            starts, lambda p, j: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, j + 1) - p, F.lit(WINDOW)))
        )
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    def doubled(sorted_windows: Column) -> Column:
        def same(x: Column, j: Column) -> Column:
            return F.coalesce(F.get(sorted_windows, j)["h"] == x["h"], F.lit(False))

        twice = F.filter(sorted_windows, lambda x, j: same(x, j + 1) | same(x, j - 1))
        return let(F.sort_array(F.transform(twice, lambda x: x["at"])), covered)

    def of_hashes(hashes: Column) -> Column:
        windows = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at")))
        unique = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(unique, 0).otherwise(let(F.sort_array(windows), doubled))

    def windows_of(word_hashes: Column) -> Column:
        # Each word is hashed once; windows combine the hashes. The last places start no whole window.
        whole = F.slice(word_hashes, 1, F.size(word_hashes) - (WINDOW - 1))
        return F.transform(whole, lambda h, i: F.xxhash64(h, *(F.get(word_hashes, i + k) for k in range(1, WINDOW))))

    hashes = let(F.transform(words, lambda w: F.xxhash64(w)), windows_of)
    return F.when(F.size(words) > WINDOW, let(hashes, of_hashes)).otherwise(0)


def text_statistics() -> Column:
    """The counts that the rules use, as a struct, from the column ``text``."""
    text = F.coalesce("text", F.lit(""))

    def matches(pattern: str) -> Column:
        return (F.size(F.split(text, pattern, -1)) - 1).cast("long")

    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = let(
        words,
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_words(w).cast("long").alias("n_repeat_words"),
        ),
    )
    return F.struct(
        counts.alias("words"),
        matches(r"[#*$%&|<>]").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        matches(r"\p{Lu}").alias("n_capitals"),
        matches(r"[^\p{L}\p{N}\s]").alias("n_marks"),
    )


def _features() -> dict[str, Column]:
    """The transformed statistics: smoothed means and shares."""
    counts = ("word_chars", "n_capitals", "n_marks", "n_symbols")
    bases = (F.col("n_words"), F.col("word_chars"), F.col("word_chars"), F.col("n_words"))
    out = {}
    for (name, typical, _), count, base, size in zip(FEATURES, counts, bases, (1, 6, 6, 1)):
        smooth = SMOOTHING * size
        out[name] = (F.col(count) + typical * smooth) / (base + smooth)
    return out


def _distance(centre: str = "m", root: str = "l") -> Column:
    """Squared Mahalanobis distance, by forward substitution through the covariance's Cholesky root."""
    y: list[Column] = []
    for i, (name, _, _) in enumerate(FEATURES):
        rest = F.col(name) - F.col(f"{centre}{i}")
        for j in range(i):
            rest = rest - F.col(f"{root}{i}{j}") * y[j]
        y.append(rest / F.col(f"{root}{i}{i}"))
    total = F.lit(0.0)
    for part in y:
        total = total + part * part
    return total


def _with_root(groups: DataFrame) -> DataFrame:
    """Add the Cholesky root ``l`` of the covariance ``c``, kept away from singular by the least spreads."""
    for i, (_, _, spread) in enumerate(FEATURES):
        for j in range(i + 1):
            rest = F.col(f"c{j}{i}") + (spread**2 if i == j else 0.0)
            for k in range(j):
                rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            entry = F.sqrt(F.greatest(rest, F.lit(spread**2 / 4))) if i == j else rest / F.col(f"l{j}{j}")
            groups = groups.withColumn(f"l{i}{j}", entry)
    return groups


def _pooled(features: DataFrame) -> DataFrame:
    """Every row once for each pool it counts in, with ``pool``, its place in ``POOLS``.

    Languages are pooled only where a source in them is small, and all
    documents only where such a language is small, too. ``lang`` and ``source``
    are null where the pool spans them.
    """
    sources = features.groupBy("lang", "source").agg(F.count("*").alias("n"))
    langs = sources.groupBy("lang").agg(F.sum("n").alias("n"), F.min("n").alias("least"))
    langs = saved(langs.where(F.col("least") < LEAST_GROUP), "quality-languages")
    small = F.col("n") < LEAST_GROUP
    wanted = [F.lit(True), F.col("whole_lang").isNotNull(), F.lit(not langs.where(small).isEmpty())]
    rows = _join_groups(features, langs.where(~small).select("lang", F.lit(True).alias("whole_lang")), ["lang"], "left")
    pools = [
        F.when(use, F.struct(F.lit(i).alias("pool"), *(F.when(F.lit(k in keys), F.col(k)).alias(k) for k in POOLS[0])))
        for i, (use, keys) in enumerate(zip(wanted, POOLS))
    ]
    names = [name for name, _, _ in FEATURES]
    return rows.select(F.explode(F.array_compact(F.array(*pools))).alias("_pool"), *names).select("_pool.*", *names)


def group_estimates(features: DataFrame) -> DataFrame:
    """Robust centre and covariance root of every pool that documents are judged by.

    Starts from medians and interquartile ranges; each step keeps the closest
    ``CORE_SHARE`` of a group and estimates anew from them. Every step is a
    partial aggregate, so a group may hold any share of the rows.
    """
    names = [name for name, _, _ in FEATURES]
    keys = ["pool", *POOLS[0]]
    features = _pooled(features)
    quartiles = [F.percentile_approx(n, [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i, n in enumerate(names)]
    enough = (F.col("n") >= LEAST_GROUP) | (F.col("pool") == len(POOLS) - 1)
    start = features.groupBy(*keys).agg(F.count("*").alias("n"), *quartiles).where(enough)
    spread = {f"c{i}{i}": F.pow((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, F.lit(2)) for i in range(len(names))}
    cross = {f"c{i}{j}": F.lit(0.0) for i, j in combinations_with_replacement(range(len(names)), 2) if i != j}
    groups = start.withColumns({f"m{i}": F.col(f"q{i}")[1] for i in range(len(names))} | spread | cross)
    groups = saved(_with_root(groups).select(*keys, *_estimate_columns()), "quality-groups")
    for _ in range(STEPS):
        placed = _join_groups(features, groups, keys).withColumn("d", _distance())
        limit = placed.groupBy(*keys).agg(F.percentile_approx("d", CORE_SHARE, 1000).alias("limit"))
        core = _join_groups(placed.select(*keys, "d", *names), limit, keys).where("d <= limit")
        pairs = list(combinations_with_replacement(range(len(names)), 2))
        # The core is a truncated sample; its covariance is widened to that of a whole normal one.
        moments = [F.avg(n).alias(f"m{i}") for i, n in enumerate(names)]
        moments += [(F.covar_pop(names[i], names[j]) * 2.0).alias(f"c{i}{j}") for i, j in pairs]
        groups = saved(
            _with_root(core.groupBy(*keys).agg(*moments)).select(*keys, *_estimate_columns()), "quality-groups"
        )
    return groups


def _estimate_columns() -> list[str]:
    p = range(len(FEATURES))
    return [f"m{i}" for i in p] + [f"l{i}{j}" for i in p for j in range(i + 1)]


def _join_groups(rows: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Add the columns of each row's group; null languages and sources are groups too."""
    named = groups.withColumnsRenamed({k: f"_{k}" for k in keys})
    on = reduce(and_, (rows[k].eqNullSafe(named[f"_{k}"]) for k in keys), F.lit(True))
    return rows.join(named, on, how).drop(*(f"_{k}" for k in keys))


def _with_distance(features: DataFrame, groups: DataFrame) -> DataFrame:
    """Add each row's ``distance`` from the first of its pools that has an estimate."""
    for i, keys in enumerate(POOLS):
        estimate = F.struct(*_estimate_columns()).alias(f"_estimate{i}")
        features = _join_groups(features, groups.where(F.col("pool") == i).select(*keys, estimate), keys, "left")
    first = F.coalesce(*(F.col(f"_estimate{i}") for i in range(len(POOLS))))
    return features.withColumn("_first", first).withColumn("distance", _distance("_first.m", "_first.l"))


def _base_failed() -> Column:
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def _counted(docs: DataFrame, *more: Column) -> DataFrame:
    """``doc_id, lang, source``, the columns ``more``, the counts and the verdict of the fixed limits."""
    kept = docs.select("doc_id", "lang", "source", *more, text_statistics().alias("_counts"))
    counts = kept.select("*", "_counts.*").select("*", "words.*").drop("_counts", "words")
    return counts.withColumn("base_failed", _base_failed())


def judge_quality(docs: DataFrame) -> DataFrame:
    """Counts, ``base_failed`` and ``kept`` for every row of ``docs``.

    ``docs`` needs ``doc_id, text, lang, source``; other columns are ignored.
    ``base_failed``: fewer than 10 words, or over a fifth of the words inside
    repeated 5-word windows; null and empty texts fail. ``kept`` is false for
    those and for outliers of their language and source, or of their language
    or all documents where fewer than ``LEAST_GROUP`` are alike. Repeated rows are
    judged alike; an empty table gives an empty result.
    """
    features = saved(_counted(docs), "quality").withColumns(_features())
    groups = group_estimates(features.where("not base_failed"))
    judged = _with_distance(features, groups)
    kept = ~F.col("base_failed") & F.coalesce(F.col("distance") <= CUTOFF, F.lit(True))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        kept.alias("kept"), "distance",
    )


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps, with their own columns.

    Every text is counted once: its row is written with its counts, and the
    verdict reads that table, so texts never move through a shuffle.
    """
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    features = saved(_counted(docs, row), "quality").where("not base_failed").withColumns(_features())
    judged = _with_distance(features, group_estimates(features))
    return judged.where(F.coalesce(F.col("distance") <= CUTOFF, F.lit(True))).select("row.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality verdict on every row of the ``documents`` table."""
    return judge_quality(read_table(spark, tables_dir, "documents"))
