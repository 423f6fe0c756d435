"""Main text extraction. Each page is parsed once, and all later steps read its outline."""

from collections import Counter
from dataclasses import fields

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterworks.llm.batches import to_python_lists, with_arrow_columns
from meterworks.llm.documents import ascii_lower, columns_except, sanitize_text
from meterworks.llm.pages.outline import OUTLINE_FIELDS, Outline, outline
from meterworks.llm.pages.slots import main_text
from meterworks.llm.pages.templates import (
    MIN_PAGES,
    MIN_SHARE,
    deduce_templates,
    iter_templates,
    with_templates,
)
from meterworks.llm.steps import stored

_OUTLINE_COLUMNS = [field.name for field in fields(Outline)]
_TOKEN_COUNTS_FIELD = "tally array<struct<key: long, kind: byte, element: long, prose: int, occurrences: int>>"


def extract_main_text(
    pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE
) -> DataFrame:
    """Replace each page's ``html`` with its article ``text``, one block per line.

    HTML entities are decoded, and whitespace within a block is collapsed to a single space. Null,
    empty and boilerplate-only pages produce an empty string. If the ``url`` has no host, or the
    host has fewer than ``min_pages`` pages, there is no template and only the page's markup is used.
    """
    outlines = outline_pages(pages)
    templates = stored(deduce_templates)(outlines, min_pages, min_share)

    def extract_batch(batch: pa.StructArray) -> list[list[str]]:
        parsed = map(
            Outline, *(to_python_lists(batch.field(name)) for name in _OUTLINE_COLUMNS)
        )
        return [list(map(main_text, parsed, iter_templates(batch)))]

    input_col = F.struct("host", "template", *_OUTLINE_COLUMNS)
    text_df = with_arrow_columns(
        with_templates(outlines, templates), input_col, extract_batch, "text string"
    )
    return text_df.select("_row.*", "text")


@stored
def outline_pages(pages: DataFrame) -> DataFrame:
    """Parse each page into a ``host`` hash, outline columns and token counts (``tally``)."""

    def parse_batch(batch: pa.Array) -> list[list]:
        parsed = [outline(page) for page in batch.to_pylist()]
        columns = [
            [getattr(page, name) for page in parsed] for name in _OUTLINE_COLUMNS
        ]
        return [*columns, [_count_tokens(page) for page in parsed]]

    host = ascii_lower(F.regexp_extract(sanitize_text("url"), "://([^/?#]*)", 1))
    row = F.struct(*columns_except(pages, ["html", "text"])).alias("_row")
    pages_with_host = pages.select(
        row, F.when(host != "", F.xxhash64(host)).alias("host"), "html"
    )
    schema = f"{OUTLINE_FIELDS}, {_TOKEN_COUNTS_FIELD}"
    return with_arrow_columns(
        pages_with_host, sanitize_text("html"), parse_batch, schema
    ).drop("html")


def _count_tokens(page: Outline) -> list[tuple]:
    index_by_key = dict(zip(page.keys, range(len(page.keys))))
    return [
        (key, page.kinds[idx], page.keys[page.parents[idx]], page.prose[idx], count)
        for (key, count), idx in zip(
            Counter(page.keys).items(), index_by_key.values(), strict=True
        )
    ]
