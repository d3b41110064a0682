"""Main-text extraction by wrapper induction: text shared by a host's pages is template, and varying text is content.

Each page is aligned with its host's most common layout, and Spark counts occurrences of each text per slot across
all pages. The resulting *wrapper* identifies the host's constant slots and texts, and the slot containing most of the
varying text. Tasks only process individual pages and their wrappers, regardless of how many pages a host has.
"""

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    greatest,
    inline,
    lit,
    when,
)

from wakeline.functions.names import unique_column_name
from wakeline.llm.corpus import extract_host
from wakeline.llm.dom import TextBlock, parse_page
from wakeline.llm.layouts import (
    PROSE_TAGS,
    Layout,
    align,
    find_content_slot,
    find_boilerplate,
    build_layout,
)
from wakeline.llm.rowwise import make_rowwise_udf
from wakeline.operators.skew import join_lookup
from wakeline.runtime import register_pickle_by_value, stage_as_parquet

register_pickle_by_value(__name__)

_LAYOUT_FIELDS = {"labels": pa.list_(pa.string()), "parents": pa.list_(pa.int32())}
_BLOCK_FIELDS = {"slots": pa.int32(), "texts": pa.int64(), "chars": pa.int64()}
_BLOCK_LIST_FIELDS = {name: pa.list_(dtype) for name, dtype in _BLOCK_FIELDS.items()}
_WRAPPER_COLUMNS = [*_LAYOUT_FIELDS, "content", "constant_slots", "constant_texts"]


def induce_wrappers(
    pages: DataFrame, constant_share: float = 0.9, min_pages: int = 5
) -> DataFrame:
    """Learn a wrapper per `host`: layout (`labels`, `parents`), `content` slot, `constant_slots` and `constant_texts`.

    A slot is constant if at least `constant_share` of its blocks also appear in that slot on another page, which
    covers rotating notices. A text is constant if it appears in the same slot on at least that fraction of the host's
    pages, and on at least `min_pages` pages. Duplicate pages are counted once. If layouts are equally common, the
    largest is chosen. `content` is null if no text varies.
    """
    outline = make_rowwise_udf(
        _parse_page_structure, pa.struct(_LAYOUT_FIELDS | _BLOCK_LIST_FIELDS)
    )("html")
    with_host = pages.select(extract_host("url").alias("host"), "html").dropna(
        subset="host"
    )
    outlines = stage_as_parquet(
        with_host.select("host", outline.alias("outline"))
        .select("host", "outline.*")
        .distinct()
    )
    templates = (
        outlines.groupBy("host", *_LAYOUT_FIELDS)
        .count()
        .groupBy("host")
        .agg(
            expr("max(struct(count, size(labels), labels, parents)) AS best"),
            F.sum("count").alias("host_pages"),
        )
        .selectExpr(
            "host",
            "host_pages",
            "best.labels AS template_labels",
            "best.parents AS template_parents",
        )
    )
    mapped = make_rowwise_udf(
        _map_blocks_to_template, pa.list_(pa.struct(_BLOCK_FIELDS))
    )(*_LAYOUT_FIELDS, "template_labels", "template_parents", *_BLOCK_FIELDS)
    blocks = join_lookup(outlines, templates, ["host"], "inner", "texts").select(
        "host", "host_pages", inline(mapped)
    )
    text_counts = blocks.groupBy("host", "host_pages", "slots", "texts", "chars").agg(
        count("*").alias("n")
    )
    is_constant = col("n") >= greatest(
        lit(min_pages), constant_share * col("host_pages")
    )
    # The collected lists stay small: constant texts appear on most pages, so average blocks per page bounds them.
    slot_stats = text_counts.groupBy("host", col("slots").alias("slot")).agg(
        expr("sum(if(n = 1, chars, 0)) AS varying"),
        (expr("sum(if(n > 1, n, 0)) / sum(n)") >= constant_share).alias("constant"),
        collect_list(when(is_constant, col("texts"))).alias("constant_texts"),
    )
    host_stats = slot_stats.groupBy("host").agg(
        expr("collect_list(array(slot, varying)) AS varying"),
        expr(
            "array_sort(collect_list(slot) FILTER (WHERE constant AND slot >= 0)) AS constant_slots"
        ),
        expr("array_sort(flatten(collect_list(constant_texts))) AS constant_texts"),
    )
    wrappers = host_stats.join(
        templates.drop("host_pages").toDF("host", *_LAYOUT_FIELDS), "host"
    )
    content_slot = make_rowwise_udf(_find_content, pa.int32())(
        *_LAYOUT_FIELDS, "varying"
    )
    return wrappers.withColumn("content", content_slot).select(
        "host", *_WRAPPER_COLUMNS
    )


def extract_main_text(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Add each page's main text as `text`: the varying blocks of its content slot, separated by blank lines.

    Null or empty HTML yields an empty string. If a page has no host or wrapper, or its layout lacks the content slot,
    extraction falls back to using only the page's own text. Long pages are not truncated. Each row is processed
    independently, including duplicates and rows with a null id, and empty input yields empty output. An existing
    `text` column is overwritten, and all others are preserved.
    """
    aliases = {
        name: unique_column_name(pages, name) for name in ("host", *_WRAPPER_COLUMNS)
    }
    lookup = wrappers.select(
        *(col(name).alias(alias) for name, alias in aliases.items())
    )
    joined = join_lookup(
        pages.withColumn(aliases["host"], extract_host("url")),
        lookup,
        [aliases["host"]],
        "left",
        "url, html",
    )
    text = make_rowwise_udf(_extract_article_text, pa.string())(
        "html", *(aliases[name] for name in _WRAPPER_COLUMNS)
    )
    return joined.withColumn("text", text).drop(*aliases.values())


def extract_visible_text(pages: DataFrame) -> DataFrame:
    """Add each page's visible text, including template text, as `text` with one block per line."""
    return pages.withColumn(
        "text", make_rowwise_udf(_parse_visible_text, pa.string())("html")
    )


def _text_hash(block: TextBlock) -> int:
    return xxhash.xxh3_64_intdigest(block.text.encode()) >> 1


def _parse_visible_text(markup: str | None) -> str:
    return "\n".join(block.text for block in parse_page(markup).blocks)


def _read(markup: str | None) -> tuple[Layout, list[tuple[int, TextBlock]]]:
    """Parse a page into its layout and (slot, block) pairs, excluding blocks its markup identifies as boilerplate."""
    page = parse_page(markup)
    (layout, node_to_slot), boilerplate_nodes = build_layout(page), find_boilerplate(
        page
    )
    return layout, [
        (node_to_slot[block.node], block)
        for block in page.blocks
        if block.node not in boilerplate_nodes
    ]


def _parse_page_structure(markup: str | None) -> dict:
    layout, blocks = _read(markup)
    return {
        "labels": layout.labels,
        "parents": layout.parents,
        "slots": [slot for slot, _ in blocks],
        "texts": [_text_hash(block) for _, block in blocks],
        "chars": [len(block.text) - block.link_chars for _, block in blocks],
    }


def _map_blocks_to_template(
    labels, parents, template_labels, template_parents, slots, texts, chars
) -> list[tuple[int, int, int]]:
    """Map a page's distinct blocks to template slots. Unmatched slots get `~slot` of their nearest matched ancestor."""
    alignment = align(
        Layout(labels, parents), Layout(template_labels, template_parents)
    )
    template_slots = []
    for slot, parent in enumerate(parents):
        template_slots.append(
            alignment[slot]
            if slot in alignment
            else min(template_slots[parent], ~template_slots[parent])
        )
    return list(
        dict.fromkeys(zip((template_slots[slot] for slot in slots), texts, chars))
    )


def _find_content(labels, parents, varying: list[list[int]]) -> int | None:
    weights = [0] * len(labels)
    for slot, chars in varying:
        weights[max(slot, ~slot)] += chars
    return find_content_slot(Layout(labels, parents), weights)


def _extract_article_text(
    markup: str | None, labels, parents, content, constant_slots, constant_texts
) -> str:
    layout, blocks = _read(markup)
    alignment = align(layout, Layout(labels, parents)) if labels else {}
    constant_slots, constant_texts = set(constant_slots or ()), set(
        constant_texts or ()
    )
    if content is not None:
        blocks = [
            (slot, block)
            for slot, block in blocks
            if _text_hash(block) not in constant_texts
        ]
    varying = [
        (slot, block)
        for slot, block in blocks
        if content is None or alignment.get(slot) not in constant_slots
    ]

    weights = [0] * len(layout.labels)
    for slot, block in varying:
        weights[slot] += len(block.text) - block.link_chars
    root = next(
        (slot for slot, template_slot in alignment.items() if template_slot == content),
        None,
    )
    if not root or not any(weights[slot] for slot in layout.within([root])):
        root = find_content_slot(layout, weights)
    if root is None:
        return ""
    content_slots = layout.within(layout.namesakes(root))
    titles = [
        block
        for slot, block in varying
        if block.node.tag == "h1" and (slot < root or slot in content_slots)
    ]

    def is_article_block(slot: int, block: TextBlock) -> bool:
        if slot not in content_slots:
            return bool(titles) and block is titles[-1]
        # Keep prose even in constant slots: paragraphs also repeat when pages copy content from each other.
        if layout.labels[slot] in PROSE_TAGS:
            return True
        return (
            content is None or alignment.get(slot) not in constant_slots
        ) and block.link_chars < 0.9 * len(block.text)

    return "\n\n".join(
        block.text for slot, block in blocks if is_article_block(slot, block)
    )
