"""Fixed schemas of the tables the jobs read and write. No job infers a schema."""

from pyspark.sql import types as T

S, I, L, B, TS, BIN = (T.StringType(), T.IntegerType(), T.LongType(), T.BooleanType(),
                       T.TimestampType(), T.BinaryType())


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


TASK_LISTS = _schema(("list_id", S), ("title", S), ("position", I), ("updated_at", TS))

TASKS = _schema(("id", S), ("list_id", S), ("seq", L), ("status", S), ("hidden", B),
                ("title", S), ("notes", S), ("updated", TS), ("fetched_at", TS))

# The log record: the columns of Spark's Kafka source.
RECORDS = _schema(("topic", S), ("partition", I), ("offset", L), ("key", BIN),
                  ("value", BIN), ("timestamp", TS))

ROUTES = _schema(("category", S), ("destination", S))

CONSUMER_GROUPS = _schema(("group_id", S), ("topic", S), ("reset", S), ("created_at", TS))

TOPIC_PARTITIONS = _schema(("topic", S), ("partition", I), ("created_at", TS))

OFFSET_COMMITS = _schema(("group_id", S), ("topic", S), ("partition", I), ("offset", L),
                         ("commit_seq", L), ("committed_at", TS))

DELIVERIES = _schema(("group_id", S), ("topic", S), ("partition", I), ("offset", L),
                     ("attempt", I), ("outcome", S), ("destination", S), ("note_id", S),
                     ("delivered_at", TS))

# The seven fields of a note, in the order producers write them.
NOTE_FIELDS = ("title", "content", "category", "tags", "source", "timestamp", "google_task_id")

NOTE = T.StructType([
    T.StructField("title", S), T.StructField("content", S), T.StructField("category", S),
    T.StructField("tags", T.ArrayType(S)), T.StructField("source", S),
    T.StructField("timestamp", S), T.StructField("google_task_id", S),
])

TABLES = {
    "task_lists": TASK_LISTS,
    "tasks": TASKS,
    "records": RECORDS,
    "routes": ROUTES,
    "consumer_groups": CONSUMER_GROUPS,
    "topic_partitions": TOPIC_PARTITIONS,
    "offset_commits": OFFSET_COMMITS,
    "deliveries": DELIVERIES,
}
