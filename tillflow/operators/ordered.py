"""Running totals, previous values and as-of joins for skewed keys that are too large for one task.

A window partitioned by merchant would sort the largest merchant in a single task. Instead, hot keys
are range-partitioned into slices of roughly equal size, and the window runs per key and slice.
State from earlier slices is carried forward using one aggregate row per slice.

Full rows are shuffled once. There are two slicing strategies:

- By a caller-supplied ``bucket``, such as the hour. It must be non-decreasing in the sort order,
  whose first column must not be null. The input is scanned at most twice, with no sampling or
  broadcast. All rows of a key and bucket go to one task, so pre-aggregate ties if individual rows
  aren't needed. The task count scales with the input file size. If the bucket is a column name, the
  result can be grouped by the keys and that column without another shuffle.
- Otherwise by sampled boundaries, which works for any order and also distributes large groups of
  ties. There are at most a few boundaries per shuffle partition, so they are safe to broadcast. The
  input is scanned up to four times, so ``materialize`` it first if it is expensive to compute.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillflow.functions.names import ColumnOrName, as_column
from tillflow.operators.joins import lookup_join
from tillflow.operators.spreading import spread, estimate_task_count
from tillflow.session import shuffle_partitions
from tillflow.workspace import materialize

# Slices are hash-partitioned, so the load is balanced only if each task gets several.
SLICES_PER_TASK = 8
# Below this size, the cost of computing boundaries outweighs the benefit.
FEWEST_ROWS_PER_SLICE = 20_000
SAMPLED_ROWS_PER_SLICE = 20

_BOUNDARIES = "_cuts"
_POSITION = "_position"
_SLICE = "_slice"
_AT_BOUNDARY = "_at_cut"
_SALT = "_salt"
_INHERITED = "_inherited"
_HELPER_COLUMNS = (_BOUNDARIES, _POSITION, _SLICE, _AT_BOUNDARY, _SALT, _INHERITED)


def running_sums(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sums: Mapping[str, str],
    bucket: ColumnOrName | None = None,
    has_openings: bool = False,
    with_closings: bool = False,
) -> DataFrame:
    """Add running totals per key. ``sums`` maps each new column to the non-null column it sums.

    Rows that tie on ``order`` get the same total, which includes all of them.

    With ``has_openings``, each ``bucket`` supplies its opening totals in a row with null ``order``
    columns, which is not returned. Unneeded buckets can then be omitted from the input. Otherwise,
    ``with_closings`` adds a row after each key's last ``bucket``, with only the key and its totals.
    """
    if bucket is not None:
        slice_agg = None if has_openings else F.sum
        summed = _with_bucketed_window(
            rows,
            keys,
            order,
            bucket,
            sums,
            slice_agg,
            F.sum,
            neutral=0,
            with_closings=with_closings,
        )
        return summed.withColumns({total: F.zeroifnull(total) for total in sums})
    cross_slice = _cross_slice_window(keys)
    # Boundary rows are salted across many tasks, so they also inherit their own slice's total.
    inherited = {
        total: F.when(
            F.col(_AT_BOUNDARY), F.sum(F.sum(value)).over(cross_slice)
        ).otherwise(F.sum(F.sum(value)).over(_preceding_rows_frame(cross_slice)))
        for total, value in sums.items()
    }
    local = {
        total: F.when(
            ~F.col(_AT_BOUNDARY), F.sum(value).over(_within_slice_window(keys, order))
        )
        for total, value in sums.items()
    }
    combined = {
        total: F.zeroifnull(total) + F.zeroifnull(F.col(_INHERITED)[total])
        for total in sums
    }
    with_partials = _with_local_and_inherited(rows, keys, order, local, inherited)
    return with_partials.withColumns(combined).drop(*_HELPER_COLUMNS)


def with_previous_values(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    source_columns: Mapping[str, str],
    bucket: ColumnOrName | None = None,
) -> DataFrame:
    """Add the last non-null value preceding each row within its key.

    ``source_columns`` maps each new column to its source column. A row with a non-null source value
    must not tie on ``order`` with another row of the same key.
    """

    def last_in_slice(value: str) -> Column:
        return F.max_by(value, F.when(F.col(value).isNotNull(), F.struct(*order)))

    last_non_null = partial(F.last, ignorenulls=True)
    if bucket is not None:
        return _with_bucketed_window(
            rows,
            keys,
            order,
            bucket,
            source_columns,
            last_in_slice,
            last_non_null,
            frame=_preceding_rows_frame,
            one_shuffle=True,
        )
    local, inherited = {}, {}
    for name, value in source_columns.items():
        inherited[name] = last_non_null(last_in_slice(value)).over(
            _preceding_rows_frame(_cross_slice_window(keys))
        )
        local[name] = last_non_null(value).over(
            _preceding_rows_frame(_within_slice_window(keys, order))
        )
    combined = {
        name: F.coalesce(name, F.col(_INHERITED)[name]) for name in source_columns
    }
    with_partials = _with_local_and_inherited(rows, keys, order, local, inherited)
    return with_partials.withColumns(combined).drop(*_HELPER_COLUMNS)


def join_as_of(
    events: DataFrame, versions: DataFrame, keys: Sequence[str], time: str
) -> DataFrame:
    """Add a ``version`` struct to each event with its key's latest version at or before its time.

    ``versions`` has the ``keys``, ``time`` and any value columns, with one row per key and time.
    The two sides are merged in time order, so no event is ever paired with more than one version.
    """
    value_columns = [name for name in versions.columns if name not in (*keys, time)]
    changes = versions.select(*keys, time, F.struct(*value_columns).alias("_change"))
    timeline = materialize(events.unionByName(changes, allowMissingColumns=True))
    timeline = timeline.withColumn("_is_event", F.col("_change").isNull())
    filled = with_previous_values(
        timeline, keys, [time, "_is_event"], {"version": "_change"}
    )
    return filled.filter("_is_event").drop("_is_event", "_change")


def _assign_slices(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Assign slice numbers that increase with ``order``. A key without boundaries has one slice.

    Rows equal to a boundary form their own salted slice. A large group of ties or duplicates is
    certain to be sampled, so it is also distributed across many tasks.
    """
    row_count = rows.count()
    max_slices = SLICES_PER_TASK * shuffle_partitions(rows.sparkSession)
    slice_count = min(max_slices, row_count // FEWEST_ROWS_PER_SLICE)
    if slice_count > 1:
        sample = rows.sample(
            min(1.0, slice_count * SAMPLED_ROWS_PER_SLICE / row_count), seed=0
        )
        # Materialize so that all consumers and task retries see the same boundaries.
        boundaries = materialize(_compute_slice_boundaries(sample, keys, order))
    else:
        boundaries = _compute_slice_boundaries(rows.filter(F.lit(False)), keys, order)
    sliced = lookup_join(rows, F.broadcast(boundaries), keys)

    position = F.col(_POSITION)
    boundary_count = F.col(_SLICE)
    sliced = sliced.withColumns({_POSITION: F.struct(*order), _SLICE: F.lit(0)})
    # Binary search for the number of boundaries at or before the row, most significant bit first.
    for bit in (2**power for power in reversed(range(slice_count.bit_length()))):
        has_bit = F.get(_BOUNDARIES, boundary_count.bitwiseOR(bit - 1)) <= position
        sliced = sliced.withColumn(
            _SLICE,
            F.when(has_bit, boundary_count.bitwiseOR(bit)).otherwise(boundary_count),
        )

    at_boundary = F.col(_AT_BOUNDARY)
    return sliced.withColumn(
        _AT_BOUNDARY, F.get(_BOUNDARIES, boundary_count - 1).eqNullSafe(position)
    ).withColumns(
        {
            _SLICE: 2 * boundary_count - at_boundary.cast("int"),
            _SALT: F.when(at_boundary, F.spark_partition_id()),
        }
    )


def _compute_slice_boundaries(
    sample: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the ``order`` values at which each hot key is split into slices.

    The sample affects only load balancing, never the result.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        sample.withColumn("_ends_slice", row_number % SAMPLED_ROWS_PER_SLICE == 0)
        .filter("_ends_slice")
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_set(F.struct(*order))).alias(_BOUNDARIES))
    )


def _with_local_and_inherited(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    local: Mapping[str, Column],
    inherited: Mapping[str, Column],
) -> DataFrame:
    """Add the ``local`` window columns and a struct of the slice's ``inherited`` values."""
    slice_keys = [*keys, _SLICE, _AT_BOUNDARY]
    inherited_struct = F.struct(
        *(value.alias(name) for name, value in inherited.items())
    ).alias(_INHERITED)
    sliced = _assign_slices(rows, keys, order)
    hot_key_rows = sliced.drop(_SALT).filter(F.col(_BOUNDARIES).isNotNull())
    per_slice = hot_key_rows.groupBy(*slice_keys).agg(inherited_struct)
    return lookup_join(
        sliced.withColumns(dict(local)), F.broadcast(per_slice), slice_keys
    )


def _with_bucketed_window(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: ColumnOrName,
    source_columns: Mapping[str, str],
    slice_agg: Callable[[str], Column] | None,
    window_func: Callable[[str], Column],
    frame: Callable[[WindowSpec], WindowSpec] = lambda window: window,
    neutral: int | None = None,
    with_closings: bool = False,
    one_shuffle: bool = False,
) -> DataFrame:
    """Add a column for each entry in ``source_columns`` by applying ``window_func`` to its source.

    ``slice_agg`` reduces a slice to the single value that represents it in the window function.
    Carrying forward null or the ``neutral`` value has no effect, so it needs no opening row. If
    ``slice_agg`` is None, ``rows`` must already contain the opening rows.

    If ``slice_agg`` also needs the order columns, ``one_shuffle`` lets it share a shuffle with the
    window. The input is then scanned only once, unless it has additional columns.
    """
    tasks = estimate_task_count(rows)
    value_columns = list(dict.fromkeys(source_columns.values()))
    slice_column = bucket if isinstance(bucket, str) else _SLICE
    slice_keys = [*keys, slice_column]
    in_slice = F.col(slice_column).isNotNull()
    is_closing = F.lit(with_closings) & ~in_slice
    slice_tasks = (
        (tasks or shuffle_partitions(rows.sparkSession)) if one_shuffle else tasks
    )
    repartition_by_slice = partial(spread, keys=slice_keys, tasks=slice_tasks)
    sliced = rows.withColumn(slice_column, as_column(bucket))
    with_openings = partitioned = repartition_by_slice(sliced)
    if slice_agg:
        per_slice = partitioned.groupBy(*slice_keys).agg(
            *(slice_agg(name).alias(name) for name in value_columns)
        )
        # Each slice emits an opening row for the next, where its null order columns sort it first.
        # The row emitted by the last slice has a null slice and is the key's closing row.
        by_slice = Window.partitionBy(*keys).orderBy(slice_column)
        cumulative_window = by_slice.rowsBetween(Window.unboundedPreceding, 0)
        carried_forward = {
            value: window_func(value).over(cumulative_window) for value in value_columns
        }
        non_neutral_checks = (
            F.col(value).isNotNull() & ~F.col(value).eqNullSafe(neutral)
            for value in value_columns
        )
        openings = (
            spread(per_slice, keys, tasks)
            .withColumns(
                {**carried_forward, slice_column: F.lead(slice_column).over(by_slice)}
            )
            .filter((in_slice & reduce(or_, non_neutral_checks)) | is_closing)
        )
        if one_shuffle:
            # A union of co-partitioned inputs preserves their partitioning.
            with_openings = partitioned.unionByName(
                repartition_by_slice(openings), allowMissingColumns=True
            )
        else:
            # Re-alias the columns, or Spark won't reuse the upstream shuffles of ``rows`` on both sides.
            data_rows = sliced.toDF(*sliced.columns).filter(~is_closing)
            with_openings = repartition_by_slice(
                data_rows.unionByName(openings, allowMissingColumns=True)
            )
    within_slice = frame(Window.partitionBy(*slice_keys).orderBy(*order))
    return (
        with_openings.withColumns(
            {
                name: window_func(value).over(within_slice)
                for name, value in source_columns.items()
            }
        )
        .filter(F.col(order[0]).isNotNull() | is_closing)
        .withColumns(
            {value: F.when(~is_closing, F.col(value)) for value in value_columns}
        )
        # Restore the original types, which the union with the opening totals widens.
        .withColumns(
            {
                value: F.col(value).cast(rows.schema[value].dataType)
                for value in value_columns
            }
        )
        .drop(_SLICE)
    )


def _within_slice_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys, _SLICE, _SALT).orderBy(*order)


def _cross_slice_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(_SLICE)


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
