"""Extract the main text of web pages using per-host wrapper induction.

Each distinct page is aligned with its host's layouts, and per-slot content statistics use partial aggregation. Only a
host's layouts and their statistics are gathered into one task. The wrappers are then broadcast-joined to the pages,
which avoids skew: a host with a third of the crawl is aggregated and extracted by as many tasks as any other third.
"""

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook.llm.batches import map_chunks
from haulbook.llm.dom import parse
from haulbook.llm.wrappers import (
    Site,
    Slot,
    SlotStats,
    extract,
    classify_slots,
    merge_layouts,
    summarize_page,
    serialize_structure,
    prune_single_page_slots,
)
from haulbook.operators.joins import join_lookup
from haulbook.settings import ConfigurableLimit
from haulbook.storage import materialize

# Broadcast threshold for per-host tables. Above it, the pages are shuffled by host.
MAX_BROADCAST_HOST_BYTES = ConfigurableLimit(
    "spark.haulbook.llm.maxBroadcastHostBytes", 64 * 2**20
)

_ROW_OVERHEAD_BYTES = 48

# A host's shapes are pre-merged in this many partitions. The count is fixed so layouts are the same on any cluster.
_SHAPE_PARTITIONS = 64

# Distinct titles required for a shape to get its own layout. With fewer, its pages may be versions of one article.
_MIN_TITLES_FOR_SHAPE = 5

_BOX_FIELDS = "box: int, text: long, chars: long, plain_chars: long, titles: int, lines: array<struct<line: long, size: long>>"
_OUTLINES_SCHEMA = f"host string, page long, title long, shape string, boxes array<struct<{_BOX_FIELDS}>>"
_TREES_SCHEMA = "host string, tree string, is_exact boolean"
_SLOT_ASSIGNMENTS_SCHEMA = (
    "host string, shape string, places array<struct<layout: int, slots: array<int>>>"
)
_WRAPPERS_SCHEMA = "host string, wrapper string"
_SLOT_KEY_COLUMNS = ["host", "layout", "slot"]


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from the full ``html`` of each row in ``pages``.

    The text is the article without menus, headers, footers, sidebars, notices, ads, forms and comments. HTML entities
    are decoded, whitespace within a block is collapsed, and blocks are joined with newlines in document order.
    ``wrappers`` from :func:`induce_wrappers` may come from an earlier crawl; by default they are induced from ``pages``.

    Null, empty or textless HTML yields an empty string, and truncated or unbalanced markup is parsed best-effort. A page
    with no host, or that matches none of its host's layouts, is extracted without a wrapper. Duplicate rows are
    preserved, ids may be null, other columns are ignored, and empty input yields an empty result.
    """
    wrappers = induce_wrappers(pages) if wrappers is None else wrappers
    pages_with_host = pages.select(
        "page_id", "url", "html", extract_host("url").alias("host")
    )
    pages_with_wrapper = _join_by_host(
        pages_with_host, wrappers, F.octet_length("wrapper"), "left"
    )
    return map_chunks(
        pages_with_wrapper,
        _extract_chunk,
        "page_id long, url string, text string",
        text="html",
    )


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """Return one row per ``host``, with the wrappers for its layouts serialized as JSON in ``wrapper``.

    All pages are used, without sampling. Within a host, they are deduplicated on their non-boilerplate text.
    """
    pages_with_host = pages.select(extract_host("url").alias("host"), "html").filter(
        "host != '' AND html IS NOT NULL"
    )
    outlines = map_chunks(
        pages_with_host, _outline_chunk, _OUTLINES_SCHEMA, text="html"
    ).filter(F.size("boxes") > 0)
    deduplicated = outlines.groupBy("host", "page").agg(
        F.min(F.struct("shape", "title", "boxes")).alias("outline")
    )
    outlines = materialize(deduplicated.select("host", "outline.*"), "outlines")

    count_exprs = F.count("*").alias("pages"), F.count_distinct("title").alias("titles")
    shapes = materialize(outlines.groupBy("host", "shape").agg(*count_exprs), "shapes")
    shape_groups = shapes.withColumn(
        "part", F.pmod(F.xxhash64("shape"), F.lit(_SHAPE_PARTITIONS))
    ).groupBy("host", "part")
    sites = (
        shape_groups.applyInArrow(_merge_shapes, _TREES_SCHEMA)
        .groupBy("host")
        .applyInArrow(_merge_partial_trees, _WRAPPERS_SCHEMA)
    )
    sites = materialize(sites, "layouts")

    shapes_with_site = _join_by_host(shapes, sites, F.octet_length("wrapper"), "inner")
    slot_assignments = materialize(
        map_chunks(
            shapes_with_site,
            _assign_chunk_slots,
            _SLOT_ASSIGNMENTS_SCHEMA,
            text="wrapper",
        ),
        "places",
    )
    aligned = join_lookup(
        outlines, slot_assignments, ["host", "shape"], "inner"
    ).select("host", "boxes", F.inline("places"))
    boxes = aligned.select("host", "layout", "slots", F.inline("boxes")).withColumn(
        "slot", F.get("slots", F.col("box"))
    )
    slot_stats = _aggregate_slot_stats(
        boxes.filter(F.col("slot").isNotNull())
    ).withColumnRenamed("host", "of_host")
    return (
        sites.groupBy("host")
        .cogroup(slot_stats.groupBy("of_host"))
        .applyInArrow(_mark_site, _WRAPPERS_SCHEMA)
    )


def extract_host(url_column: str) -> Column:
    """Return a URL's lowercase host without user info, port or ``www.``, or an empty string if it has none."""
    pattern = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]*)"
    return F.coalesce(F.regexp_extract(F.lower(url_column), pattern, 1), F.lit(""))


def _join_by_host(
    df: DataFrame, host_lookup: DataFrame, payload_bytes: Column, how: str
) -> DataFrame:
    host_lookup = materialize(host_lookup, "hosts")
    estimated_bytes = (
        host_lookup.agg(
            F.sum(F.octet_length("host") + payload_bytes + _ROW_OVERHEAD_BYTES)
        ).first()[0]
        or 0
    )
    can_broadcast = estimated_bytes <= MAX_BROADCAST_HOST_BYTES.of(df.sparkSession)
    return join_lookup(
        df, F.broadcast(host_lookup) if can_broadcast else host_lookup, ["host"], how
    )


def _aggregate_slot_stats(boxes: DataFrame) -> DataFrame:
    """Aggregate one row per page and slot into the :class:`SlotStats` fields for each slot."""
    sum_exprs = [F.sum(name).alias(name) for name in ("chars", "plain_chars", "titles")]
    text_stats = boxes.groupBy(*_SLOT_KEY_COLUMNS, "text").agg(
        F.count("*").alias("pages"), *sum_exprs
    )
    slot_stats = text_stats.groupBy(*_SLOT_KEY_COLUMNS).agg(
        F.sum("pages").alias("pages"), F.max("pages").alias("agreeing"), *sum_exprs
    )
    slot_stats = materialize(slot_stats, "slots")
    repeated_lines = (
        boxes.select(*_SLOT_KEY_COLUMNS, F.inline("lines"))
        .groupBy(*_SLOT_KEY_COLUMNS, "line", "size")
        .count()
        .filter("count > 1")
    )
    majority_lines = join_lookup(
        repeated_lines, slot_stats, _SLOT_KEY_COLUMNS, "inner"
    ).filter("2 * count > pages")
    majority_lines = majority_lines.groupBy(*_SLOT_KEY_COLUMNS).agg(
        F.collect_list(F.array("line", "size", "count")).alias("lines")
    )
    return join_lookup(slot_stats, majority_lines, _SLOT_KEY_COLUMNS)


def _outline_chunk(chunk: pa.RecordBatch) -> list:
    page_hashes, title_hashes, shapes, boxes = map(
        list, zip(*(summarize_page(parse(html)) for html in chunk["html"].to_pylist()))
    )
    numeric_fields = [
        (name, pa.int64()) for name in ("box", "text", "chars", "plain_chars", "titles")
    ]
    lines_type = pa.list_(pa.struct([("line", pa.int64()), ("size", pa.int64())]))
    return [
        chunk["host"],
        page_hashes,
        title_hashes,
        shapes,
        pa.array(boxes, pa.list_(pa.struct([*numeric_fields, ("lines", lines_type)]))),
    ]


def _merge_shapes(shapes: pa.Table) -> pa.Table:
    trees, exact_trees = [], []
    for row in shapes.to_pylist():
        trees.append(tree := Slot.from_json(row["shape"]))
        for slot in tree.descend():
            slot.pages = row["pages"]
        if row["titles"] >= _MIN_TITLES_FOR_SHAPE:
            exact_trees.append(tree)
    merged_trees = merge_layouts(trees)
    serialized = [tree.to_json() for tree in merged_trees + exact_trees]
    is_exact = [False] * len(merged_trees) + [True] * len(exact_trees)
    return pa.table(
        {
            "host": pa.repeat(shapes["host"][0], len(serialized)),
            "tree": serialized,
            "is_exact": is_exact,
        }
    )


def _merge_partial_trees(partial_trees: pa.Table) -> pa.Table:
    merged_trees, exact_trees = [], []
    for row in partial_trees.sort_by("tree").to_pylist():
        (exact_trees if row["is_exact"] else merged_trees).append(
            Slot.from_json(row["tree"])
        )
    site = Site(
        prune_single_page_slots(merge_layouts(merged_trees)),
        {serialize_structure(tree): tree for tree in exact_trees},
    )
    return pa.table({"host": partial_trees["host"][:1], "wrapper": [site.to_json()]})


def _assign_chunk_slots(chunk: pa.RecordBatch) -> list:
    load_site = lru_cache(Site.from_json)
    assignments = [
        list(load_site(row["wrapper"]).places(row["shape"]))
        for row in chunk.to_pylist()
    ]
    assignment_type = pa.struct(
        [("layout", pa.int32()), ("slots", pa.list_(pa.int32()))]
    )
    return [
        chunk["host"],
        chunk["shape"],
        pa.array(assignments, pa.list_(assignment_type)),
    ]


def _mark_site(unclassified_site: pa.Table, slot_stats: pa.Table) -> pa.Table:
    site = Site.from_json(unclassified_site["wrapper"][0].as_py())
    stats_by_slot = {
        (row["layout"], row["slot"]): SlotStats(
            *(row[name] for name in SlotStats._fields[:-1]), row["lines"] or []
        )
        for row in slot_stats.to_pylist()
    }
    for layout_id, layout in enumerate(site.layouts()):
        classify_slots(
            layout,
            {
                slot: stats_by_slot[layout_id, slot_id]
                for slot_id, slot in enumerate(layout.descend())
                if (layout_id, slot_id) in stats_by_slot
            },
        )
    return pa.table({"host": unclassified_site["host"], "wrapper": [site.to_json()]})


def _extract_chunk(chunk: pa.RecordBatch) -> list:
    load_site = lru_cache(Site.from_json)
    pages = zip(chunk["html"].to_pylist(), chunk["wrapper"].to_pylist())
    texts = [
        extract(parse(html), load_site(wrapper) if wrapper else None)
        for html, wrapper in pages
    ]
    return [chunk["page_id"], chunk["url"], texts]
