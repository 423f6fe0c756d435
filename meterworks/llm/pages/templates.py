"""Infer each host's template from equivalence classes (Arasu and Garcia-Molina, 2003).

A token's occurrence vector holds its count on each page of the host. Tokens that a template emits
together share a vector and form an equivalence class. A class is valid if its tokens always appear
in the same order and it is always nested at the same position in the same outer class. The nested
valid classes form the template, and all other page content fills its slots.

The computation consists of aggregations by host and token, with partial aggregation before each
shuffle, so no task ever holds all the pages of a host, however large the host is.
"""

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterworks.llm.batches import to_python_lists, with_arrow_columns
from meterworks.llm.pages.outline import TEXT
from meterworks.operators.joins import join_lookup
from meterworks.sources.scratch import materialize

MIN_PAGES = 3
# This also caps a template at twenty times the token count of its host's average page.
MIN_SHARE = 0.05

# Malformed and truncated pages are common, so a class need only be valid on this share of its pages.
_VALID_SHARE = 0.9


class TemplateToken(NamedTuple):
    """A token of an equivalence class, with statistics averaged over the pages that contain it."""

    key: int
    group: int
    repeats: float
    volume: float  # characters of distinct non-link text in a block, or directly in an element


Template = dict[int, TemplateToken]


def deduce_templates(
    outlines: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE
) -> DataFrame:
    """Infer a ``template`` (an array of tokens) per ``host`` from materialized outlines.

    A class must appear on at least ``min_pages`` pages and ``min_share`` of the host's pages.
    Classes without markup are text duplicated across pages, and are excluded from the template.
    """
    outlines_with_host = outlines.filter(F.col("host").isNotNull())
    members = F.collect_list(F.struct(*TemplateToken._fields)).alias("members")
    classes = materialize(
        _find_frequent_tokens(outlines_with_host, min_pages, min_share)
        .groupBy("host", "group")
        .agg(members, F.bool_or(F.col("kind") != TEXT).alias("has_markup"))
        .filter("has_markup")
    )
    valid_classes = (
        _compute_class_shapes(
            with_templates(outlines_with_host, _build_host_templates(classes))
        )
        .groupBy("host", "group", "shape")
        .count()
        .groupBy("host", "group")
        .agg(F.max(F.when(F.col("shape").isNotNull(), F.col("count"))) / F.sum("count"))
        .toDF("host", "group", "share")
        .filter(F.col("share") >= _VALID_SHARE)
    )
    return _build_host_templates(
        classes.join(valid_classes, ["host", "group"], "left_semi")
    )


def with_templates(outlines: DataFrame, templates: DataFrame) -> DataFrame:
    """Left join each page to its host's ``template``, which is null if the host has none."""
    return join_lookup(outlines, templates, ["host"], "left", salt_by=["keys"])


def iter_templates(pages: pa.StructArray) -> Iterator[Template]:
    """Yield each page's template, keyed by token. Templates are deserialized once per host."""
    cache: dict[int | None, Template] = {}
    for host, members in zip(
        pages.field("host").to_pylist(), pages.field("template"), strict=True
    ):
        if host not in cache:
            cache[host] = {
                member["key"]: TemplateToken(**member)
                for member in members.as_py() or ()
            }
        yield cache[host]


def compute_nesting_hashes(
    keys: list[int], template: Template
) -> dict[int, int | None]:
    """For each class on a page, hash its token order and its position in the enclosing class.

    A class maps to None if its tokens do not repeat in a consistent order, if it appears at
    multiple positions, or if it interleaves with a class that started earlier.
    """
    tokens = [(key, template[key].group) for key in keys if key in template]
    sequences = defaultdict(list)
    for key, group in tokens:
        sequences[group].append(key)
    token_orders = {
        group: list(dict.fromkeys(sequence)) for group, sequence in sequences.items()
    }
    invalid_groups = {
        group
        for group, sequence in sequences.items()
        if sequence != token_orders[group] * (len(sequence) // len(token_orders[group]))
    }
    positions: dict[int, int] = {}
    open_groups: dict[int, int] = (
        {}
    )  # the last token of each open class, outermost first
    for key, group in tokens:
        if group in invalid_groups:
            continue
        if group in open_groups:
            while (inner_group := open_groups.popitem()[0]) != group:
                invalid_groups.add(inner_group)
        elif (
            positions.setdefault(
                group, position := next(reversed(open_groups.values()), -1)
            )
            != position
        ):
            invalid_groups.add(group)
            continue
        if key != token_orders[group][-1]:
            open_groups[group] = key
    hashes = {
        group: hash((positions[group], *token_orders[group]))
        for group in token_orders.keys() - invalid_groups
    }
    return hashes | dict.fromkeys(invalid_groups)


def _find_frequent_tokens(
    outlines: DataFrame, min_pages: int, min_share: float
) -> DataFrame:
    """Return each host's frequent tokens, with a hash of their occurrence vector as ``group``."""
    # The vector may have billions of entries, so fingerprint it with sums of random page weights.
    weights = {
        f"weight{seed}": F.pmod(F.xxhash64(F.lit(seed), "keys"), 2**24)
        for seed in range(2)
    }
    weighted_sums = (F.sum(F.col(name) * F.col("occurrences")) for name in weights)
    tokens = materialize(
        outlines.withColumns(weights)
        .select("host", *weights, F.inline("tally"))
        .groupBy("host", "key", "kind", "element")
        .agg(
            F.count("*").alias("pages"),
            F.avg("occurrences").alias("repeats"),
            F.max("prose").alias("prose"),
            F.xxhash64(*weighted_sums).alias("group"),
        )
    )
    volumes = tokens.groupBy("host", F.col("element").alias("key")).agg(
        F.sum("prose").alias("all")
    )
    frequent_tokens = tokens.filter(F.col("pages") >= min_pages)
    page_counts = materialize(
        frequent_tokens.groupBy("host").agg(F.max("pages").alias("host_pages"))
    )
    return (
        join_lookup(frequent_tokens, page_counts, ["host"])
        .filter(F.col("pages") >= min_share * F.col("host_pages"))
        .join(volumes, ["host", "key"], "left")
        .withColumn("volume", F.coalesce("all", "prose") / F.col("pages"))
    )


def _build_host_templates(classes: DataFrame) -> DataFrame:
    members = F.flatten(F.collect_list("members"))
    return materialize(classes.groupBy("host").agg(members.alias("template")))


def _compute_class_shapes(pages: DataFrame) -> DataFrame:
    def hash_batch(batch: pa.StructArray) -> list[list]:
        pairs = zip(
            to_python_lists(batch.field("keys")), iter_templates(batch), strict=True
        )
        return [
            [
                list(compute_nesting_hashes(keys, template).items())
                for keys, template in pairs
            ]
        ]

    schema = "shapes array<struct<group: long, shape: long>>"
    input_col = F.struct("host", "keys", "template")
    shapes_df = with_arrow_columns(
        pages.filter(F.col("template").isNotNull()), input_col, hash_batch, schema
    )
    return shapes_df.select("host", F.inline("shapes"))
