"""Reader of Markdown notebooks: their entries as a table of notes.

Files are split at the headings of entries while they are read, so a notebook of any size is
read by many tasks. A note may hold such a heading itself; its pieces are put together again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from noteflow.operators.ordering import rank_from
from noteflow.session import stored

HEADING = "\n## "
END = "\n\n---\n"
TAGS = "\n\nTags: #"
#: The text before the first date line, and the date.
DATED = r"\A((?s:.*?))\n\n\*([^\n]*)\*(?=\n\n|\z)"


def _after(text: Column, start: Column) -> Column:
    return F.substring(text, start + 1, F.length(text))


def parse_entries(entries: DataFrame) -> DataFrame:
    """Replace ``entry``, the text between heading mark and end line, by the fields of the note.

    Without a date line everything is title, ``timestamp`` is null, and tags and content are empty.
    """
    text = F.col("entry")
    dated = text.rlike(DATED)
    rest = F.when(dated, _after(text, F.length(F.regexp_extract(text, DATED, 0)))).otherwise("")
    tagged = F.col("_rest").startswith(TAGS)
    after_tags = _after(F.col("_rest"), F.lit(len(TAGS)))
    listed = F.substring_index(after_tags, "\n\n", 1)
    body = F.when(tagged, _after(after_tags, F.length(listed))).otherwise(F.col("_rest"))
    return entries.withColumn("_rest", rest).select(
        *[c for c in entries.columns if c != "entry"],
        F.when(dated, F.regexp_extract(text, DATED, 1)).otherwise(text).alias("title"),
        F.when(dated, F.regexp_extract(text, DATED, 2)).alias("timestamp"),
        F.when(tagged, F.split(listed, ", #")).otherwise(F.array().cast("array<string>")).alias("tags"),
        _after(body, F.lit(2)).alias("content"))


def read_notebooks(spark: SparkSession, root: str) -> DataFrame:
    """``destination, position, title, timestamp, tags, content`` of every entry under ``root``.

    ``root`` holds notebooks as ``noteflow.sources.sinks.write_notebooks`` lays them out. Positions
    count from 1 within a notebook, in the order of its files.
    """
    place = F.struct(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"))
    pieces = stored(spark.read.schema("value string, batch string, destination string").option(
        "basePath", root).option("lineSep", HEADING).text(root).select(
        "destination", place.alias("place"), F.monotonically_increasing_id().alias("id"), "value"), "pieces")
    # A file starts with a heading, so its first piece is what stands before: nothing.
    heads = pieces.where("place.block = 0").groupBy("place").agg(F.min("id").alias("id")).select("id")
    keys = stored(pieces.select("destination", "place", "id", F.col("value").endswith(END).alias("ends")).join(
        heads, "id", "left_anti"), "piece-keys")
    ranked = rank_from(keys, ["destination"], F.col("place"), ["id"], "before", counted="ends")
    whole = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", "id", "value"))),
                                     lambda p: p["value"]), HEADING)
    entries = ranked.select("id", (F.col("before") + 1).alias("position")).join(pieces, "id").groupBy(
        "destination", "position").agg(whole.alias("entry"))
    return parse_entries(entries.withColumn("entry", F.when(F.col("entry").endswith(END), F.substring(
        "entry", F.lit(1), F.length("entry") - len(END))).otherwise(F.col("entry"))))
