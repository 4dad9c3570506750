"""Languages of web pages, from several kinds of evidence fused by Bayes' rule.

* The text: byte trigrams under counts from documents of known language.
* The language that the markup declares, the address suffix and a language
  code in the path: how often each value comes with each language is learned
  from the pages themselves, by their text alone.
* The host: a prior from the other pages of the host, smoothed towards that of
  its domain, which is smoothed towards that of all pages.

Every table of counts is a grouped sum with partial aggregation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmetrics.llm.tables import saved
from tickmetrics.sources.tables import read_table

#: Trigram counts per language go into this many places.
PLACES = 1 << 15
#: Trigrams depend on each other; a text weighs no more than this many independent ones.
MOST_WEIGHT = 60
#: Pages that the level above counts for in a smoothed prior.
SMOOTHING = 5.0
#: Elements whose text is about the site rather than the page.
ASIDE = {b"script", b"style", b"nav", b"footer", b"aside", b"header", b"title"}

_FOLD = np.arange(256, dtype=np.int64)
_FOLD[65:91] += 32
_FOLD[[9, 10, 11, 12, 13]] = 32


def _trigrams(text: bytes) -> np.ndarray:
    b = _FOLD[np.frombuffer(text, np.uint8)]
    if len(b) < 3:
        return np.zeros(0, np.int64)
    return ((b[:-2] * 961 + b[1:-1] * 31 + b[2:]) * 40503 >> 3) & (PLACES - 1)


def _without_comments(html: bytes) -> bytes:
    kept, at = [], 0
    while (start := html.find(b"<!--", at)) >= 0 and (end := html.find(b"-->", start + 4)) >= 0:
        kept.append(html[at:start])
        at = end + 3
    return b" ".join([*kept, html[at:]])


def page_text(html: bytes) -> bytes:
    """The text of a page without markup, comments, navigation and other asides.

    An aside without a closing tag has no known end, so what follows it is kept.
    """
    parts = _without_comments(html).split(b"<")
    opened, ends = {name: [] for name in ASIDE}, {}
    for i, part in enumerate(parts[1:], 1):
        name = part.partition(b">")[0].split(None, 1)[:1]
        name = name[0].lower() if name else b""
        if name in ASIDE:
            opened[name].append(i)
        elif name[1:] in ASIDE and name[:1] == b"/" and opened[name[1:]]:
            ends[opened[name[1:]].pop()] = i
    kept, at = [parts[0]], 1
    while at < len(parts):
        at = ends.get(at, at)
        kept.append(parts[at].partition(b">")[2])
        at += 1
    return b" ".join(kept)


def language_model(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and their log probabilities per trigram place, from ``lang`` and ``text``.

    Counts cover every labelled row; what reaches the driver is a table of
    fixed size for each language, and languages are few.
    """
    names = labelled.where("lang is not null").select("lang").distinct()
    languages = sorted(r["lang"] for r in names.collect())
    number = {name: i for i, name in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.large_binary())):
                if name is not None and text.is_valid:
                    grams = np.bincount(_trigrams(text.as_py()), minlength=PLACES)
                    totals[name] = totals[name] + grams if name in totals else grams
        for name, total in totals.items():
            at = np.flatnonzero(total)
            yield pa.record_batch([np.full(len(at), number[name]), at, total[at]], names=["lang", "place", "n"])

    counted = labelled.select("lang", "text").mapInArrow(count, "lang long, place long, n long")
    table = np.full((len(languages), PLACES), 0.5)
    for lang, place, n in counted.groupBy("lang", "place").agg(F.sum("n")).toPandas().itertuples(index=False):
        table[lang, place] += n
    return languages, np.log(table / table.sum(axis=1, keepdims=True))


def _text_evidence(pages: DataFrame, model: np.ndarray) -> DataFrame:
    """Page columns, and for each language the ``text`` log likelihood and the probability ``p`` it gives alone."""
    shared = pages.sparkSession.sparkContext.broadcast(model.astype(np.float32))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            scores = np.zeros((len(batch), len(table)))
            for i, html in enumerate(batch.column(batch.num_columns - 1).cast(pa.large_binary())):
                grams = _trigrams(page_text(html.as_py())) if html.is_valid else ()
                if len(grams):
                    scores[i] = table[:, grams].mean(axis=1) * min(len(grams), MOST_WEIGHT)
            chances = np.exp(scores - scores.max(axis=1, keepdims=True))
            chances /= chances.sum(axis=1, keepdims=True)
            offsets = np.arange(0, scores.size + 1, len(table), dtype=np.int32)
            arrays = [pa.ListArray.from_arrays(offsets, x.ravel()) for x in (scores, chances)]
            columns = [batch.column(i) for i in range(batch.num_columns - 1)]
            yield pa.record_batch(columns + arrays, names=[*batch.schema.names[:-1], "text", "p"])

    fields = "page_id long, host string, declared string, suffix string, path string, text array<double>, p array<double>"
    return pages.mapInArrow(score, fields)


def identify_languages(pages: DataFrame, labelled: DataFrame) -> DataFrame:
    """``page_id, lang, probability, text_lang, declared`` for every row of ``pages``.

    ``pages`` has ``page_id, url, html``, ``labelled`` has ``lang`` and ``text``;
    other columns are ignored. Every labelled language can be found. Null pages
    and addresses are judged by what other evidence there is; without any, by
    how common the languages are. Ties go to the language first by name.
    Without labelled rows ``lang`` is null.
    """
    languages, model = language_model(labelled)
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[a-zA-Z]+://([^/:?#]+)", 1), F.lit("")))
    tag = F.regexp_extract(F.coalesce("html", F.lit("")), r"(?i)<html\b([^>]*)", 1)
    read = pages.select(
        F.col("page_id").cast("long").alias("page_id"), host.alias("host"),
        F.lower(F.regexp_extract(tag, r"(?i)\blang\s*=\s*[\"']?([a-z]{2})", 1)).alias("declared"),
        F.regexp_extract(host, r"\.([a-z]+)$", 1).alias("suffix"),
        F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z]+://[^/]+/([a-zA-Z]{2})(?:[/?#]|$)", 1)).alias("path"),
        "html",
    )
    if not languages:
        nothing = F.lit(None).cast("string")
        return read.select("page_id", nothing.alias("lang"), F.lit(None).cast("double").alias("probability"), nothing.alias("text_lang"), "declared")
    rows = _text_evidence(read, model).withColumn("domain", F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1))
    rows = saved(rows, "page-evidence")

    sums = F.array(*(F.coalesce(F.sum(F.get("p", F.lit(i))), F.lit(0.0)) for i in range(len(languages))))
    totals = rows.agg(F.count("*").alias("n"), sums.alias("p")).first()
    total = F.array(*(F.lit(t + 1.0) for t in totals["p"]))
    prior = F.array(*(F.lit((t + 1) / (totals["n"] + len(languages))) for t in totals["p"]))
    score = F.col("text")
    # How often each language comes with the value seen; the page's own share is left out.
    for clue in ("declared", "suffix", "path"):
        rows = rows.join(saved(rows.groupBy(clue).agg(sums.alias(f"{clue}_p")), "page-clues"), clue)
        others = F.zip_with(f"{clue}_p", "p", lambda s, own: F.greatest(s - own, F.lit(0.0)) + 0.5)
        score = F.zip_with(score, F.zip_with(others, total, lambda s, t: F.log(s / t)), lambda a, b: a + b)
    for level in ("domain", "host"):
        found = rows.groupBy(level).agg(F.count("*").alias(f"{level}_n"), sums.alias(f"{level}_p"))
        rows = rows.join(saved(found, "page-hosts"), level)
        others = F.zip_with(f"{level}_p", "p", lambda s, own: F.greatest(s - own, F.lit(0.0)))
        pages_seen = F.col(f"{level}_n") - 1 + SMOOTHING
        prior = F.zip_with(others, prior, lambda s, above: s + SMOOTHING * above)
        prior = F.transform(prior, lambda s: s / pages_seen)
    score = F.zip_with(score, prior, lambda s, p: s + F.log(p))
    names = F.array(*map(F.lit, languages))

    def best(scores: str) -> Column:
        return F.get(names, F.array_position(scores, F.array_max(scores)).cast("int") - 1)

    most = F.array_max("score")
    return rows.withColumn("score", score).select(
        "page_id", best("score").alias("lang"),
        (1 / F.aggregate("score", F.lit(0.0), lambda a, s: a + F.exp(s - most))).alias("probability"),
        best("text").alias("text_lang"), "declared",
    )


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every page, with a model from the labelled ``documents`` table."""
    return identify_languages(read_table(spark, tables_dir, "pages"), read_table(spark, tables_dir, "documents"))
