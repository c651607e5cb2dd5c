"""History, audit and lineage of each student's ordered changes. All take the output of `deduplicate_changes`.

The log can be heavily skewed towards one student, so every window over an id's changes is computed in slices.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count_if,
    date_add,
    datediff,
    explode,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from lakewright.operators.graphs import resolve_chains
from lakewright.operators.ordered import (
    lead_value,
    preceding_max,
    lag_value,
    running_sum,
    with_window_measures,
    assign_slices,
)
from lakewright.workspace import store


def version_history(changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of student names, with each version's lsn range and validity period."""
    is_present = col("op") != "d"
    before = col("before")
    closing = col("closing")
    change_log = assign_slices(
        changes.select("id", "lsn", "op", "new_name", "committed_at"),
        ["id"],
        col("lsn"),
    )
    change_log = with_window_measures(
        change_log, ["id"], before=lag_value(when(is_present, struct("new_name")))
    )
    version_boundaries = change_log.filter(
        ~is_present | ~before.eqNullSafe(struct("new_name"))
    )
    versions = with_window_measures(
        version_boundaries,
        ["id"],
        version_no=running_sum(is_present.cast("int")),
        closing=lead_value(struct("lsn", "committed_at")),
    )
    return versions.filter(is_present).select(
        "id",
        "version_no",
        col("new_name").alias("name"),
        col("lsn").alias("from_lsn"),
        closing["lsn"].alias("to_lsn"),
        col("committed_at").alias("valid_from"),
        closing["committed_at"].alias("valid_to"),
        closing.isNull().alias("is_current"),
    )


def _with_previous_state(
    base: DataFrame, changes: DataFrame, *state_cols: str
) -> DataFrame:
    """Add a `before` struct with the op and `state_cols` of the id's previous change, or null if the id was absent.

    Base snapshot rows are prepended to the log as changes with a null lsn, which avoids a join.
    """
    base_changes = base.select(
        "id", lit("r").alias("op"), col("name").alias("new_name")
    )
    change_log = changes.unionByName(base_changes, allowMissingColumns=True).select(
        changes.columns
    )
    before = lag_value(when(col("op") != "d", struct("op", *state_cols)))
    return with_window_measures(
        assign_slices(change_log, ["id"], struct("lsn")), ["id"], before=before
    ).filter("lsn IS NOT NULL")


def audit_before_images(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Return changes inconsistent with the previous state, which indicate a lost change or a stale base snapshot."""
    op = col("op")
    was_present = col("before").isNotNull()
    expected_name = col("before.new_name")
    seen_name = when(op.isin("u", "d"), col("old_name")).when(
        op == "r", col("new_name")
    )
    problem = (
        when(op == "c", when(was_present, "already_present"))
        .when(~was_present, "not_present")
        .when(~expected_name.eqNullSafe(seen_name), "name_mismatch")
    )
    return (
        _with_previous_state(
            base, changes.select("id", "lsn", "op", "old_name", "new_name"), "new_name"
        )
        .select(
            "id",
            "lsn",
            "op",
            problem.alias("problem"),
            expected_name.alias("expected_name"),
            seen_name.alias("seen_name"),
        )
        .filter("problem IS NOT NULL")
    )


def daily_headcount(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Count joiners, leavers and total students for each day the log spans, including days without changes."""
    commit_date = col("commit_date")
    dated_changes = changes.select(
        "id", "lsn", "op", col("committed_at").cast("date").alias("commit_date")
    )
    was_present = col("before").isNotNull()
    is_present = col("op") != "d"
    counts = {
        "change_count": F.count("*"),
        "joiners": count_if(is_present & ~was_present),
        "leavers": count_if(was_present & ~is_present),
    }
    transitions = _with_previous_state(
        base, dated_changes.filter(commit_date.isNotNull())
    )
    daily_counts = transitions.groupBy(commit_date).agg(
        *[count.alias(name) for name, count in counts.items()]
    )

    # The data is now at most one row per day. Each row is exploded to fill the date gap up to the next one.
    date_window = Window.orderBy(commit_date)
    is_gap_day = col("days_later") > 0
    return (
        daily_counts.withColumn(
            "headcount",
            F.sum(col("joiners") - col("leavers")).over(date_window) + base.count(),
        )
        .withColumn(
            "span",
            coalesce(
                datediff(lead(commit_date).over(date_window), commit_date), lit(1)
            ),
        )
        .withColumn("days_later", explode(sequence(lit(0), col("span") - 1)))
        .select(
            date_add(commit_date, "days_later").alias("commit_date"),
            *[when(is_gap_day, 0).otherwise(col(name)).alias(name) for name in counts],
            "headcount",
        )
    )


def primary_key_changes(changes: DataFrame) -> DataFrame:
    """Detect primary key changes, which appear in the feed as one delete and one insert at the same lsn."""

    def id_for_op(op: str) -> Column:
        return F.max(when(col("op") == op, col("id")))

    changes_by_lsn = changes.groupBy("lsn").agg(
        id_for_op("d").alias("old_id"),
        id_for_op("c").alias("new_id"),
        F.count("*").alias("change_count"),
    )
    return changes_by_lsn.filter("change_count = 2").dropna().drop("change_count")


def id_lineage(changes: DataFrame) -> DataFrame:
    """Resolve each primary key change through all subsequent ones to the student's final id."""
    key_changes = store(primary_key_changes(changes)).rows
    inserts = key_changes.select(
        col("new_id").alias("id"), "lsn", lit(False).alias("leaves")
    )
    key_events = inserts.union(key_changes.select("old_id", "lsn", lit(True)))
    # In descending lsn order, an insert's nearest preceding delete is the next key change away from that id.
    descending_lsn = bitwise_not("lsn")
    next_delete = preceding_max(when(col("leaves"), descending_lsn))
    with_next_delete = with_window_measures(
        assign_slices(key_events, ["id"], descending_lsn, stored=True),
        ["id"],
        departure=next_delete,
    )
    edges = with_next_delete.filter("NOT leaves").select(
        col("lsn").alias("node"),
        bitwise_not("departure").alias("successor"),
        col("id").alias("value"),
    )
    return key_changes.join(
        resolve_chains(edges).toDF("lsn", "final_id", "move_count"), "lsn"
    )
