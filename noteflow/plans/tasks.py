"""Jobs over the task exports: state, parsing, notes and the task-side reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noteflow.operators import codec, tasks as ops
from noteflow.operators.tags import tag_clusters as clusters
from noteflow.operators.tags import tag_cooccurrence as cooccurrence
from noteflow.operators.tags import tag_frequency as frequency
from noteflow.operators.suggest import suggest_category as suggest
from noteflow.plans.common import TASK_LIST, table
from noteflow.session import run_dir
from noteflow.sources import sinks


def pending_tasks(spark: SparkSession, root: str) -> DataFrame:
    """Task rows that are neither completed nor hidden (unknown state is pending)."""
    return ops.pending_tasks(table(spark, root, "tasks")).select("seq", "id", "status", "hidden")


PENDING_TASKS_SQL = """
SELECT seq, id, status, hidden FROM tasks
WHERE NOT (coalesce(status = 'completed', false) OR coalesce(hidden, false))
"""


def select_list(spark: SparkSession, root: str, name: str = TASK_LIST) -> DataFrame:
    """Task rows of the first list (lowest position) named exactly ``name``."""
    rows = ops.select_list(table(spark, root, "tasks"), table(spark, root, "task_lists"), name)
    return rows.select("seq", "id", "list_id", "status", "hidden", "title", "notes", "fetched_at")


SELECT_LIST_SQL = """
SELECT t.seq, t.id, t.list_id, t.status, t.hidden, t.title, t.notes, t.fetched_at
FROM tasks t
WHERE t.list_id = (SELECT list_id FROM task_lists WHERE title = 'Capture Inbox'
                   ORDER BY position LIMIT 1)
"""


def latest_task_state(spark: SparkSession, root: str) -> DataFrame:
    """One current row per task id, tolerant of late and repeated fetch rows."""
    return ops.latest_task_state(table(spark, root, "tasks"))


LATEST_TASK_STATE_SQL = """
SELECT id, seq, list_id, status, hidden, title, notes, updated, fetched_at, n_fetches
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, seq DESC) AS rn,
             count(DISTINCT seq) OVER (PARTITION BY id) AS n_fetches
      FROM tasks)
WHERE rn = 1
"""


def parse_tags(spark: SparkSession, root: str) -> DataFrame:
    """Tags, category and cleaned text of each distinct fetch row."""
    rows = ops.one_per_seq(table(spark, root, "tasks"))
    return ops.parse_tags(rows).select("seq", "clean", "category", "tags")


def drop_empty_tasks(spark: SparkSession, root: str) -> DataFrame:
    """Which fetch rows are only hashtags with blank notes (completed unpublished)."""
    return ops.drop_empty_tasks(table(spark, root, "tasks"))


def build_notes(spark: SparkSession, root: str) -> DataFrame:
    """The seven-field note of every fetch row that is not dropped."""
    return ops.build_notes(table(spark, root, "tasks"))


def encode_notes(spark: SparkSession, root: str) -> DataFrame:
    """Each note as a log record: UTF-8 category key, UTF-8 JSON value."""
    return codec.encode_notes(ops.build_notes(table(spark, root, "tasks")))


def split_oversized(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Record size of each note and whether it fits the 1,000,000-byte limit.

    Rejected notes are kept whole, with their reason, in the table ``rejected`` under ``out``;
    a further run on the same folder adds only new ones.
    """
    notes = ops.build_notes(table(spark, root, "tasks"))
    rejected = codec.split_oversized(notes, keep=tuple(notes.columns)).where("not accepted").drop("accepted")
    sinks.append_new(rejected, f"{out or run_dir(spark, 'split_oversized')}/rejected", ["seq"])
    return codec.split_oversized(notes).select("seq", "size", "accepted")


def task_status_changes(spark: SparkSession, root: str) -> DataFrame:
    """Change feed: fetches at which a task's status or hidden flag changed."""
    return ops.task_status_changes(table(spark, root, "tasks"))


TASK_STATUS_CHANGES_SQL = """
WITH t AS (SELECT DISTINCT ON (seq) * FROM tasks),
w AS (SELECT id, seq, fetched_at, status, hidden,
             lag(status) OVER (PARTITION BY id ORDER BY fetched_at, seq) AS old_status,
             lag(hidden) OVER (PARTITION BY id ORDER BY fetched_at, seq) AS old_hidden,
             row_number() OVER (PARTITION BY id ORDER BY fetched_at, seq) AS rn
      FROM t)
SELECT id, seq, fetched_at, old_status, status AS new_status, old_hidden, hidden AS new_hidden
FROM w
WHERE rn > 1 AND (status IS DISTINCT FROM old_status OR hidden IS DISTINCT FROM old_hidden)
"""


def list_status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Current tasks per list by state and by whether they carry a hashtag."""
    return ops.list_status_summary(table(spark, root, "tasks"), table(spark, root, "task_lists"))


LIST_STATUS_SUMMARY_SQL = r"""
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, seq DESC) AS rn
                 FROM tasks) WHERE rn = 1),
s AS (
  SELECT list_id,
         CASE WHEN coalesce(hidden, false) THEN 'hidden'
              WHEN status = 'completed' THEN 'completed' ELSE 'pending' END AS state,
         regexp_matches(coalesce(title, '') || ' ' || coalesce(notes, ''), '#[\p{L}\p{N}_]') AS tagged
  FROM cur)
SELECT s.list_id, l.title, s.state, s.tagged, count(*)::BIGINT AS n_tasks
FROM s LEFT JOIN task_lists l USING (list_id)
GROUP BY s.list_id, l.title, s.state, s.tagged
"""


def pending_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Per list: current pending tasks, empty ones among them, oldest update."""
    return ops.pending_backlog(table(spark, root, "tasks"), table(spark, root, "task_lists"))


def current_parsed(spark: SparkSession, root: str) -> DataFrame:
    return ops.parse_tags(ops.current_rows(table(spark, root, "tasks")))


def tag_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Per hashtag over current tasks: tasks, mentions, and tasks it categorises."""
    return frequency(current_parsed(spark, root))


def tag_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of hashtags used together on current tasks."""
    return cooccurrence(current_parsed(spark, root))


def tag_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of hashtags linked by joint use on at least two tasks."""
    return clusters(cooccurrence(current_parsed(spark, root)))


def suggest_category(spark: SparkSession, root: str) -> DataFrame:
    """A learned category suggestion for every current task with text.

    The parsed current tasks are written once to the job's folder; training (which
    counts and ranks labels) then reads that table instead of re-deriving it.
    """
    path = f"{run_dir(spark, 'suggest_category')}/tasks"
    current = ops.current_rows(table(spark, root, "tasks"), ("id", "title", "notes"))
    ops.parse_tags(current).select("id", "clean", "category").write.parquet(path)
    return suggest(spark.read.parquet(path))


def first_fetches(tasks: DataFrame) -> DataFrame:
    return tasks.groupBy("id").agg(F.min("fetched_at").alias("first_fetched"))
