"""The routing configuration: category to notebook destination."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noteflow import schemas

log = logging.getLogger(__name__)

DEFAULT_CATEGORY = "_default"


class RoutingError(ValueError):
    """The routing configuration is invalid and nothing may be written with it."""


def routes_frame(spark: SparkSession, mapping: Mapping[str, str]) -> DataFrame:
    """A routes table from a ``category -> destination`` mapping (e.g. parsed YAML)."""
    return spark.createDataFrame(list(mapping.items()), schemas.ROUTES)


def _plain_values(node):
    """A YAML node with every scalar as the text it holds; an empty value, ``~`` or ``null`` is None."""
    import yaml

    if isinstance(node, yaml.MappingNode):
        return [(str(key.value), _plain_values(value)) for key, value in node.value]
    if isinstance(node, yaml.SequenceNode):
        return [_plain_values(v) for v in node.value]
    return None if node.style is None and node.value in ("", "~", "null") else node.value


def read_settings(text: str) -> dict:
    """The sections of a YAML configuration text, each a list of (name, value) pairs.

    Names and values are text exactly as written: ``no``, ``012`` and ``1.50`` are not converted.
    """
    import yaml

    node = yaml.compose(text)
    return dict(_plain_values(node)) if isinstance(node, yaml.MappingNode) else {}


def routes_from_yaml(spark: SparkSession, text: str, section: str = "routing") -> DataFrame:
    """A routes table from the ``routing`` mapping of a YAML configuration text.

    Keys and values are taken as text exactly as written; a value left empty in the
    YAML (null) is kept as null, so validation rejects it.
    """
    pairs = read_settings(text).get(section) or []
    if not isinstance(pairs, list) or not all(isinstance(p, tuple) for p in pairs):
        raise RoutingError(f"'{section}' is not a mapping")
    return spark.createDataFrame(pairs, schemas.ROUTES)


def load_routes(routes: DataFrame) -> DataFrame:
    """Validate a routes table and return ``category, destination, enabled, is_default``.

    Categories are kept exactly as written: case, spaces and the empty string count.
    An empty destination switches a category off. The whole configuration is rejected
    when a destination is null or a category occurs twice; a missing ``_default``
    route only gives a warning, since notes without a route are then skipped.
    """
    checks = routes.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("destination").isNull()).alias("null_dest"),
        F.count_if(F.col("category").isNull()).alias("null_cat"),
        F.count_distinct("category").alias("distinct_cat"),
        F.count_if(F.col("category") == DEFAULT_CATEGORY).alias("defaults"),
    ).first()
    if checks["null_dest"]:
        raise RoutingError(f"{checks['null_dest']} route(s) have a null destination")
    if checks["null_cat"]:
        raise RoutingError(f"{checks['null_cat']} route(s) have a null category")
    if checks["distinct_cat"] != checks["n"]:
        raise RoutingError("a category occurs more than once")
    if not checks["defaults"]:
        log.warning("no '%s' route: notes without their own route will be skipped",
                    DEFAULT_CATEGORY)
    return routes.select(
        "category", "destination",
        (F.col("destination") != "").alias("enabled"),
        (F.col("category") == DEFAULT_CATEGORY).alias("is_default"),
    )


def default_destination(routes: DataFrame) -> str | None:
    """Destination of the ``_default`` route, or None when there is none."""
    row = routes.filter(F.col("category") == DEFAULT_CATEGORY).select("destination").first()
    return None if row is None else row["destination"]
