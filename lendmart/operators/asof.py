"""Point-in-time (as-of) joins and lookback aggregates. A point is a row with a key and a date to look up.

Joining on the key and filtering by date would pair every point of a key with every one of its events. Instead, points
and events are unioned into one timeline per key and scanned with an ordered window: one shuffle and linear work.

All inputs must have at most one row per key and day, as cleaned and daily aggregated tables do. Window partition size
is then bounded by the date range, however many raw rows a key has. Points may exceed this limit if they are
materialized and ``spread_by`` names one of their columns: hot keys are then salted, with events replicated per salt.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendmart.functions.columns import as_struct, quote, quote_all
from lendmart.operators.reshape import union_tables
from lendmart.operators.salting import salt_skewed_keys
from lendmart.operators.sieve import mark_listed

_DAY = "_day"
_IS_POINT = "_is_point"
_KEY = "_timeline_key"
_ACTIVE_SNAPSHOT = "_snapshot_in_use"


class LookbackAggregate(NamedTuple):
    """An aggregate over the events up to a point, optionally limited to the last ``days`` days."""

    aggregate: Column
    days: int | None = None


def with_lookback_aggregates(
    points: DataFrame,
    events: DataFrame,
    aggregates: Mapping[str, LookbackAggregate],
    *,
    key: str,
    point_date: str,
    event_date: str,
    spread_by: str | None = None,
) -> DataFrame:
    """Add aggregates to each point, computed over its key's events on or before ``point_date``.

    Null keys and dates never match. After the union, point rows are null in all event columns, so aggregates must
    ignore nulls: ``count(event_date)`` counts events, ``count(*)`` does not.
    """
    shared_cols = sorted((set(points.columns) & set(events.columns)) - {key})
    if shared_cols:
        raise ValueError(
            f"points and events may share only the key, not {', '.join(shared_cols)}"
        )
    point_cols = quote_all(points.columns)
    partition_cols = [key]
    if spread_by:
        points, events = salt_skewed_keys(points, events, key, spread_by)
        partition_cols.append("_salt")
    timeline_df = union_tables(
        [
            points.withColumns({_DAY: F.unix_date(point_date), _IS_POINT: F.lit(True)}),
            events.filter(F.isnotnull(key) & F.isnotnull(event_date)).withColumn(
                _DAY, F.unix_date(event_date)
            ),
        ]
    )
    day_window = Window.partitionBy(*partition_cols).orderBy(_DAY)
    agg_exprs = (
        aggregate.over(
            day_window if days is None else day_window.rangeBetween(1 - days, 0)
        ).alias(name)
        for name, (aggregate, days) in aggregates.items()
    )
    return (
        timeline_df.select(*point_cols, *agg_exprs, _IS_POINT)
        .filter(_IS_POINT)
        .drop(_IS_POINT)
    )


def asof_join(
    points: DataFrame,
    snapshots: Mapping[str, DataFrame],
    *,
    key: str,
    point_date: str,
    snapshot_date: str,
    how: str = "inner",
    max_age_days: Mapping[str, int] | None = None,
    rank_by: Sequence[str] = (),
    spread_by: str | None = None,
) -> DataFrame:
    """Join each point to the latest row of each snapshot table on or before ``point_date``.

    Each table adds a struct column named after it, holding the entire matched row except the key, nulls included. Rows
    older than the table's entry in ``max_age_days`` do not match. An ``inner`` join keeps points that match in all
    tables; a ``left`` join keeps all points, with null structs where unmatched. All tables share one shuffle.

    With ``rank_by``, the row on or before ``point_date`` that ranks highest on those columns is selected instead.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', not {how!r}")

    def to_events(name: str, df: DataFrame) -> DataFrame:
        row = as_struct(column for column in df.columns if column != key)
        return df.select(key, snapshot_date, row).toDF(key, "_dated", name)

    def build_snapshot_aggregate(struct_col: str) -> LookbackAggregate:
        if not rank_by:
            return LookbackAggregate(F.last(struct_col, ignorenulls=True))
        rank = F.struct(*(f"{struct_col}.{column}" for column in rank_by))
        return LookbackAggregate(
            F.max_by(struct_col, F.when(F.isnotnull(struct_col), rank))
        )

    def null_if_stale(name: str) -> Column:
        row = F.col(quote(name))
        return F.when(
            F.datediff(point_date, row[snapshot_date]) <= max_age_days[name], row
        )

    events = union_tables(to_events(name, df) for name, df in snapshots.items())
    aggregates = {name: build_snapshot_aggregate(quote(name)) for name in snapshots}
    date_kwargs = {"point_date": point_date, "event_date": "_dated"}
    joined_df = with_lookback_aggregates(
        points, events, aggregates, key=key, spread_by=spread_by, **date_kwargs
    )
    if max_age_days:
        joined_df = joined_df.withColumns(
            {name: null_if_stale(name) for name in snapshots if name in max_age_days}
        )
    return (
        joined_df.dropna(subset=quote_all(snapshots)) if how == "inner" else joined_df
    )


def asof_candidates(
    points: DataFrame,
    snapshots: DataFrame,
    *,
    key: str,
    point_date: str,
    snapshot_date: str,
) -> DataFrame:
    """Prefilter snapshots to those that are the latest as of some point, allowing a few false positives.

    Only keys and dates are shuffled, which helps when snapshots are wide and outnumber the points. The snapshots are
    read twice, so they should be materialized.
    """

    def select_key_dates(df: DataFrame, date_col: str, is_point: bool) -> DataFrame:
        non_null_df = df.filter(F.isnotnull(key) & F.isnotnull(date_col))
        return non_null_df.select(key, date_col, F.lit(is_point)).toDF(
            _KEY, snapshot_date, _IS_POINT
        )

    timeline_df = union_tables(
        [
            select_key_dates(snapshots, snapshot_date, False),
            select_key_dates(points, point_date, True),
        ]
    )
    next_is_point = F.lead(_IS_POINT).over(
        Window.partitionBy(_KEY).orderBy(snapshot_date, _IS_POINT)
    )
    active_df = timeline_df.withColumn(
        _ACTIVE_SNAPSHOT, next_is_point & ~F.col(_IS_POINT)
    ).filter(_ACTIVE_SNAPSHOT)
    # Equal keys of different types hash differently, and the union may have widened the key type.
    keyed_df = snapshots.withColumn(
        _KEY, F.col(key).cast(timeline_df.schema[_KEY].dataType)
    )
    return (
        mark_listed(keyed_df, active_df, [_KEY, snapshot_date], _ACTIVE_SNAPSHOT)
        .filter(_ACTIVE_SNAPSHOT)
        .drop(_KEY, _ACTIVE_SNAPSHOT)
    )
