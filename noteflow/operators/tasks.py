"""Task operators: list selection, current state, hashtag parsing and note building.

A task appears once per fetch of its list; rows with equal ``seq`` are copies of one
fetch. The producer turns each pending task into a note keyed by its first hashtag.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from noteflow.functions import text
from noteflow.functions.timeutil import iso_utc
from noteflow.operators.joins import broadcast_if_small

TASK_COLUMNS = ("id", "seq", "list_id", "status", "hidden", "title", "notes", "updated",
                "fetched_at")

SOURCE = "google_tasks"
UNTITLED = "Untitled"
DEFAULT_CATEGORY = "_default"


def one_per_seq(tasks: DataFrame) -> DataFrame:
    """One row per fetch: rows with equal ``seq`` are copies."""
    return tasks.dropDuplicates(["seq"])


def is_pending(status: Column, hidden: Column) -> Column:
    """Neither completed nor hidden; an unknown status or flag counts as pending."""
    return ~(status.eqNullSafe(F.lit("completed")) | hidden.eqNullSafe(F.lit(True)))


def pending_tasks(tasks: DataFrame) -> DataFrame:
    """Keep rows that are neither completed nor hidden; repeated rows stay repeated."""
    return tasks.filter(is_pending(F.col("status"), F.col("hidden")))


def chosen_list(lists: DataFrame, name: str) -> DataFrame:
    """The one list of lowest position whose title equals ``name`` exactly (or none)."""
    return (lists.filter(F.col("title") == F.lit(name))
            .agg(F.min_by("list_id", "position").alias("list_id"))
            .filter(F.col("list_id").isNotNull()))


def select_list(tasks: DataFrame, lists: DataFrame, name: str) -> DataFrame:
    """Keep the task rows of the first list named ``name``; no match gives no rows."""
    # The chosen list is a single-row global aggregate, so broadcasting it is safe.
    return tasks.join(F.broadcast(chosen_list(lists, name)), "list_id", "left_semi")


def current_rows(tasks: DataFrame, columns: tuple[str, ...] = TASK_COLUMNS) -> DataFrame:
    """One current row per task id, with ``columns``: latest ``fetched_at``, ties to the larger ``seq``.

    Late rows (larger ``seq``, older ``fetched_at``) do not replace newer state. Partial
    aggregation keeps the shuffle to one row per id per task.
    """
    cols = [c for c in columns if c != "id"]
    latest = F.max_by(F.struct(*[F.col(c) for c in cols]),
                      F.struct(F.col("fetched_at"), F.col("seq")))
    return tasks.groupBy("id").agg(latest.alias("row")).select("id", *[F.col(f"row.{c}").alias(c) for c in cols])


def latest_task_state(tasks: DataFrame) -> DataFrame:
    """The current row of each task and ``n_fetches``, the number of its distinct fetches.

    Fetches are counted apart, from ids and numbers only: counted in one go with the current row,
    titles and notes would be shuffled for every fetch.
    """
    fetches = tasks.groupBy("id").agg(F.count_distinct("seq").alias("n_fetches"))
    return current_rows(tasks).join(fetches, "id", "left")


def parse_tags(df: DataFrame, title: str = "title", notes: str = "notes") -> DataFrame:
    """Add ``tags``, ``category`` (first tag or null) and ``clean`` (text without tags).

    The parsed text is the title, a space, then the notes.
    """
    full = text.task_text(F.col(title), F.col(notes))
    return (df.withColumn("_text", full)
            .withColumn("tags", text.hashtags(F.col("_text")))
            .withColumn("category", text.first_tag(F.col("tags")))
            .withColumn("clean", text.without_tags(F.col("_text")))
            .drop("_text"))


def mark_dropped(parsed: DataFrame, notes: str = "notes") -> DataFrame:
    """Add ``dropped``: the text is only hashtags and the notes are blank.

    Such tasks are completed without publishing. Title ``#a`` with notes ``#b`` is
    kept, because the raw notes are not blank.
    """
    return parsed.withColumn("dropped", (F.col("clean") == "") & text.is_blank(F.col(notes)))


def drop_empty_tasks(tasks: DataFrame) -> DataFrame:
    """``seq, id, dropped`` for each distinct fetch."""
    return mark_dropped(parse_tags(one_per_seq(tasks))).select("seq", "id", "dropped")


def note_columns(parsed: DataFrame) -> dict[str, Column]:
    """The seven note fields of a parsed task row, with the producer's defaults."""
    return {
        "title": F.when(F.col("clean") == "", F.lit(UNTITLED)).otherwise(F.col("clean")),
        "content": F.coalesce(text.strip(F.col("notes")), F.lit("")),
        "category": F.coalesce(F.col("category"), F.lit(DEFAULT_CATEGORY)),
        "tags": F.col("tags"),
        "source": F.lit(SOURCE),
        "timestamp": iso_utc(F.col("fetched_at")),
        "google_task_id": F.col("id"),
    }


def to_notes(tasks: DataFrame, keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Parse, drop empty tasks and build notes; keeps the ``keep`` columns in front."""
    parsed = mark_dropped(parse_tags(tasks)).filter(~F.col("dropped"))
    cols = note_columns(parsed)
    return parsed.select(*keep, *[c.alias(n) for n, c in cols.items()])


def build_notes(tasks: DataFrame) -> DataFrame:
    """The note of each distinct fetch that is not dropped, keyed by ``seq``."""
    return to_notes(one_per_seq(tasks))


def task_status_changes(tasks: DataFrame) -> DataFrame:
    """Each fetch whose status or hidden flag differs from the task's previous fetch.

    Rows are ordered per id by ``fetched_at`` then ``seq``; nulls equal nulls; the
    first fetch of an id is not a change. Each window holds one task's fetches.
    """
    w = Window.partitionBy("id").orderBy("fetched_at", "seq")
    return (one_per_seq(tasks).select("id", "seq", "fetched_at", "status", "hidden")
            .withColumn("old_status", F.lag("status").over(w))
            .withColumn("old_hidden", F.lag("hidden").over(w))
            .withColumn("_first", F.row_number().over(w) == 1)
            .filter(~F.col("_first") & (~F.col("status").eqNullSafe(F.col("old_status"))
                                        | ~F.col("hidden").eqNullSafe(F.col("old_hidden"))))
            .select("id", "seq", "fetched_at", "old_status",
                    F.col("status").alias("new_status"), "old_hidden",
                    F.col("hidden").alias("new_hidden")))


def task_state(status: Column, hidden: Column) -> Column:
    return (F.when(hidden.eqNullSafe(F.lit(True)), F.lit("hidden"))
            .when(status.eqNullSafe(F.lit("completed")), F.lit("completed"))
            .otherwise(F.lit("pending")))


def list_status_summary(tasks: DataFrame, lists: DataFrame) -> DataFrame:
    """Current tasks per list by state (pending, completed, hidden) and tagged or not."""
    current = parse_tags(current_rows(tasks))
    counts = (current
              .groupBy("list_id", task_state(F.col("status"), F.col("hidden")).alias("state"),
                       F.col("category").isNotNull().alias("tagged"))
              .agg(F.count(F.lit(1)).alias("n_tasks")))
    names = broadcast_if_small(lists.select("list_id", "title"))
    return counts.join(names, "list_id", "left").select(
        "list_id", "title", "state", "tagged", "n_tasks")


def pending_backlog(tasks: DataFrame, lists: DataFrame) -> DataFrame:
    """Per list: current pending tasks, how many are empty, and the oldest ``updated``."""
    current = current_rows(tasks).filter(is_pending(F.col("status"), F.col("hidden")))
    marked = mark_dropped(parse_tags(current))
    counts = marked.groupBy("list_id").agg(
        F.count(F.lit(1)).alias("n_pending"),
        F.count_if(F.col("dropped")).alias("n_empty"),
        F.min("updated").alias("oldest_updated"))
    names = broadcast_if_small(lists.select("list_id", "title"))
    return counts.join(names, "list_id", "left").select(
        "list_id", "title", "n_pending", "n_empty", "oldest_updated")


def complete_tasks(state: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Set ``status = 'completed'`` on tasks whose producer outcome is ``published`` or
    ``skipped``; ``completed_by_run`` marks them. Rejected and other tasks keep their
    status (null stays null). ``outcomes`` has ``task_id, outcome``; applying the same
    outcomes twice gives the same table."""
    done = (outcomes.filter(F.col("outcome").isin("published", "skipped"))
            .select(F.col("task_id").alias("id"), F.lit(True).alias("_done")).distinct())
    by_run = F.coalesce(F.col("_done"), F.lit(False))
    return (state.join(done, "id", "left")
            .withColumn("status", F.when(by_run, F.lit("completed")).otherwise(F.col("status")))
            .withColumn("completed_by_run", by_run).drop("_done"))
