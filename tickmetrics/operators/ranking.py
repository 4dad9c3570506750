"""Latest row per series, rankable rows and the gainers and losers boards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickmetrics.schemas import METRIC_COLUMNS

TOP_K = 5
PREVIEW_ROWS = 20
#: Parts in which each group is ranked before its leaders are compared.
SPLITS = 64


def latest_per_key(metrics: DataFrame) -> DataFrame:
    """Each series' final row with its metrics (needs ``is_last``)."""
    return metrics.where(F.col("is_last"))


def rankable(latest: DataFrame) -> DataFrame:
    """Latest rows that can be ranked: their own ``change_5min`` exists.

    The latest row is chosen first and filtered second, so a series whose last
    row lacks a change is dropped even if an earlier row had one. NaN counts
    as present.
    """
    return latest.where(F.col("change_5min").isNotNull())


def _board_order(board: str) -> list[Column]:
    change = F.col("change_5min")
    first = change.desc() if board == "gainers" else change.asc()
    return [first, F.col("id").asc_nulls_first()]


def top_board(rankable_rows: DataFrame, board: str, k: int = TOP_K) -> DataFrame:
    """``rank, id, symbol`` of the top ``k`` rows for ``board``.

    ``gainers`` orders ``change_5min`` descending and ``losers`` ascending, NaN
    above every number either way, ties by ``id`` (NULL first). There is no
    sign test. The global sort and limit plan as a per-partition top-k merged
    on one task, so only ``k`` rows per partition move.
    """
    if board not in ("gainers", "losers"):
        raise ValueError(f"unknown board {board!r}")
    order = _board_order(board)
    top = rankable_rows.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "id", "symbol")


def board_places(rows: DataFrame, group: Sequence[str | Column], k: int) -> DataFrame:
    """Add each row's place on both boards of its group, ``_gainers`` and ``_losers``; keep places up to ``k``."""
    ranks = {
        f"_{board}": F.row_number().over(Window.partitionBy(*group).orderBy(*_board_order(board)))
        for board in ("gainers", "losers")
    }
    return rows.withColumns(ranks).where((F.col("_gainers") <= k) | (F.col("_losers") <= k))


def boards_by_group(
    rankable_rows: DataFrame, group: Sequence[str], k: int = TOP_K
) -> DataFrame:
    """Both boards for every group (for example every replayed cycle).

    Output: the group columns, ``board``, ``rank``, ``id``, ``symbol``. A
    group's rows are ranked in ``SPLITS`` parts first, so a group of any size is
    spread over tasks and only each part's leaders meet in the final ranking.
    """
    ranked = board_places(rankable_rows, [*group, F.pmod(F.xxhash64("id"), F.lit(SPLITS))], k)
    ranked = board_places(ranked.drop("_gainers", "_losers"), group, k)
    entries = F.explode(
        F.array(
            F.struct(F.lit("gainers").alias("board"), F.col("_gainers").alias("rank")),
            F.struct(F.lit("losers").alias("board"), F.col("_losers").alias("rank")),
        )
    )
    out = ranked.select(*group, "id", "symbol", entries.alias("_entry"))
    return out.where(F.col("_entry.rank") <= k).select(
        *group, F.col("_entry.board").alias("board"), F.col("_entry.rank").alias("rank"), "id", "symbol"
    )


def preview(metrics: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """The ``n`` oldest metric rows, as the cycle prints them.

    Ordered by time, then id, price and symbol (NULL first, NaN last).
    """
    order = [F.col(c).asc_nulls_first() for c in ("timestamp", "id", "price", "symbol")]
    return metrics.select(*METRIC_COLUMNS).orderBy(*order).limit(n)
