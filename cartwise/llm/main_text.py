"""Extract the main text of web pages using per-host wrapper induction.

Spark aggregates text slot usage by host and page shape (DOM structure). Each host's shapes are aligned
into partial wrappers, which are then merged into one, so no single task processes all of a large host.
Each page is matched against its host's wrapper, whose slot usage separates template from article text.
"""

import json
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.llm import wrappers
from cartwise.llm.frames import (
    Materializer,
    scratch_tables,
    stored,
    unique_column_name,
    use_small_arrow_batches,
    sanitize_text,
)
from cartwise.llm.lookups import join_lookup
from cartwise.llm.wrappers import BOILERPLATE, TEXT, Pattern, Usage

_HEADING_TAGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
_PROSE_TAGS = _HEADING_TAGS | {TEXT, "p", "pre", "blockquote"}
# A slot is part of the template if at least this many pages fill it, all with the same text.
_MIN_TEMPLATE_PAGES = 3
_SLOT_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "shape_id": pa.binary(),
        "shape": pa.string(),
        "slot": pa.int64(),
    }
    | dict.fromkeys(("chars", "link_chars", "text_hash"), pa.int64())
    | {"names": pa.list_(pa.string())}
)


def extract_host(url_col: str = "url") -> Column:
    """Extract the lowercase host from a URL, or null if it has none."""
    return F.nullif(
        F.lower(
            F.regexp_extract(
                url_col, r"^\s*(?:[\w+.-]+:)?//(?:[^/?#@]*@)?([^/?#:\s]*)", 1
            )
        ),
        F.lit(""),
    )


def _measure_slot_usage(slot: Pattern) -> Usage:
    text = "\n".join(text for _, text, _ in slot.blocks)
    return Usage(
        1,
        len(text),
        sum(link_chars for _, _, link_chars in slot.blocks),
        xxhash.xxh3_64_intdigest(text.encode()) >> 1,
    )


def _extract_slot_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for host, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
            page = wrappers.parse(html)
            shape = json.dumps(page.to_lists())
            shape_id = xxhash.xxh3_128_digest(shape.encode())
            names = sorted(page.names())
            rows += [
                (
                    host,
                    shape_id,
                    None if i else shape,
                    i,
                    *_measure_slot_usage(slot)[1:],
                    None if i else names,
                )
                for i, slot in enumerate(page.slots())
            ]
        yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_SLOT_SCHEMA)))


def _align_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge consecutive rows with the same ``host`` and ``share`` into a wrapper, keeping only it in memory."""
    schema = pa.schema(
        {
            "host": pa.string(),
            "share": pa.int64(),
            "pages": pa.int64(),
            "wrapper": pa.string(),
        }
    )
    group_key, wrapper, n_pages = None, None, 0

    def serialize_group() -> list[dict]:
        return (
            [
                dict(
                    zip(
                        schema.names,
                        (*group_key, n_pages, json.dumps(wrapper.to_lists())),
                    )
                )
            ]
            if group_key
            else []
        )

    for batch in batches:
        output_rows = []
        for row in batch.to_pylist():
            pattern = Pattern.from_lists(json.loads(row["wrapper"]))
            for slot, usage in zip(pattern.slots(), row.get("usages", ())):
                slot.usage = Usage(*(usage[field] for field in Usage._fields))
            if row.get("rare"):
                wrappers.anonymise(pattern, set(row["rare"]))
            if (row["host"], row["share"]) != group_key:
                output_rows += serialize_group()
                group_key, wrapper, n_pages = (
                    (row["host"], row["share"]),
                    pattern,
                    row["pages"],
                )
            else:
                wrappers.generalise(wrapper, pattern)
                n_pages += row["pages"]
        yield pa.RecordBatch.from_pylist(output_rows, schema)
    yield pa.RecordBatch.from_pylist(serialize_group(), schema)


def _with_rare_names(shapes: DataFrame, materialize: Materializer) -> DataFrame:
    """Add a ``rare`` column: each shape's classes and ids on too few of the host's pages to be template."""
    join_keys = ["host", "name"]
    shape_names = shapes.select(
        "host", "shape_id", "pages", F.explode("names").alias("name")
    )
    page_counts = shape_names.groupBy(*join_keys).agg(F.sum("pages").alias("pages"))
    rare_names = materialize(
        page_counts.filter(F.col("pages") < _MIN_TEMPLATE_PAGES).select(*join_keys)
    )
    shape_names = join_lookup(
        shape_names,
        rare_names,
        join_keys,
        spread_by=["shape_id"],
        extra_bytes=F.octet_length(F.concat(*join_keys)),
    )
    rare_by_shape = shape_names.groupBy("host", "shape_id").agg(
        F.collect_list("name").alias("rare")
    )
    return shapes.drop("names").join(rare_by_shape, ["host", "shape_id"], "left")


def infer_wrappers(pages: DataFrame, shares: int = 256) -> DataFrame:
    """Infer one wrapper per host from ``url`` and ``html``, returning ``host``, ``pages`` and a JSON ``wrapper``.

    A host's shapes are hashed into up to ``shares`` buckets, each producing a partial wrapper, and
    aligned in descending order of frequency, so the result does not depend on the input partitioning.
    Every page is counted. A class or id found on fewer than three of a host's pages is replaced by a
    number, so page-specific ids do not grow the wrapper. Pages with no host or no text are ignored.
    """
    use_small_arrow_batches(pages.sparkSession)
    slots = pages.select(
        extract_host().alias("host"), sanitize_text("html").alias("html")
    ).dropna(subset="host")
    slots = slots.mapInArrow(
        _extract_slot_rows,
        "host string, shape_id binary, shape string, slot long, chars long, link_chars long, "
        "text_hash long, names array<string>",
    )
    slots = slots.groupBy("host", "shape_id", "slot").agg(
        F.max("shape").alias("shape"),
        F.max("names").alias("names"),
        F.count("*").alias("pages"),
        F.sum("chars").alias("chars"),
        F.sum("link_chars").alias("link_chars"),
        F.when(F.min("text_hash") == F.max("text_hash"), F.min("text_hash")).alias(
            "text_hash"
        ),
    )
    patterns = slots.groupBy("host", "shape_id").agg(
        F.max("shape").alias("wrapper"),
        F.max("names").alias("names"),
        F.max("pages").alias("pages"),
        F.sort_array(F.collect_list(F.struct("slot", *Usage._fields))).alias("usages"),
    )
    with scratch_tables(pages.sparkSession) as materialize:
        patterns = _with_rare_names(materialize(patterns), materialize)
        for bucket in (
            F.pmod(F.xxhash64("shape_id"), F.lit(shares)),
            F.lit(0).cast("long"),
        ):
            patterns = (
                patterns.withColumn("share", bucket)
                .repartition("host", "share")
                .sortWithinPartitions("host", "share", F.desc("pages"), "wrapper")
                .mapInArrow(
                    _align_sorted, "host string, share long, pages long, wrapper string"
                )
            )
        return stored(patterns.drop("share"))


def _is_variable_slot(usage: Usage) -> bool:
    return usage.text_hash is None or usage.pages < _MIN_TEMPLATE_PAGES


def _score_slot(usage: Usage) -> float:
    """Return a slot's mean non-link character count, down-weighting template text so it is only a fallback."""
    return (
        (usage.chars - usage.link_chars)
        / usage.pages
        * (1 if _is_variable_slot(usage) else 0.01)
    )


class _Region:
    """A page element with boilerplate removed, scored by slot usage across the host's pages."""

    def __init__(self, pattern: Pattern, page_weight: float):
        self.pattern = pattern
        self.tag = pattern.label.lstrip(BOILERPLATE).partition(".")[0].partition(">")[0]
        children = (_Region(child, page_weight) for child in pattern.children())
        self.inner = [
            region for region in children if region.chars and region.is_content
        ]
        if pattern.label == TEXT:
            n_pages, chars, link_chars, _ = pattern.usage
            self.chars = chars / n_pages
            self.link_chars = link_chars / n_pages
            self.varies = _is_variable_slot(pattern.usage)
            self.weight = _score_slot(pattern.usage)
        else:
            self.chars = sum(region.chars for region in self.inner)
            self.link_chars = sum(region.link_chars for region in self.inner)
            self.weight = sum(region.weight for region in self.inner)
            self.varies = any(region.varies for region in self.inner)
        self.is_headed = self.tag in ("h1", "main") or any(
            region.is_headed for region in self.inner
        )
        # Some sites wrap all their content in a form, or in an element named after the adjacent sidebar.
        self.is_content = not pattern.label.startswith(BOILERPLATE) or (
            self.is_headed and 2 * self.weight > page_weight
        )

    def named(self, tag: str) -> list["_Region"]:
        """Find the outermost elements with the given tag."""
        return (
            [self]
            if self.tag == tag
            else [found for region in self.inner for found in region.named(tag)]
        )

    def article(self) -> "_Region":
        """Find the main content, preferring ``article`` or ``main`` to the smallest element with most of the text."""
        for tag in ("article", "main"):
            best = max(self.named(tag), key=lambda region: region.weight, default=self)
            if best is not self and 4 * best.weight >= self.weight:
                return best.article()
        best = max(self.inner, key=lambda region: region.weight, default=None)
        variable_siblings = [
            region for region in self.inner if region is not best and region.varies
        ]
        if (
            self.tag == "article"
            or best is None
            or best.tag in _PROSE_TAGS
            or 2 * best.weight <= self.weight
            or any(region.tag in _HEADING_TAGS for region in variable_siblings)
            or 6
            * sum(
                region.weight
                for region in variable_siblings
                if region.tag in _PROSE_TAGS
            )
            > self.weight
        ):
            return self
        return best.article()

    def blocks(self) -> Iterator[tuple[int, str, int]]:
        """Yield text blocks recursively, skipping containers that are mostly links or only template text."""
        yield from self.pattern.blocks
        for region in self.inner:
            is_template = (
                self.varies
                and not region.varies
                and region.tag in ("div", "section", "ul")
            )
            is_menu = (
                2 * region.link_chars > region.chars
                and region.tag not in _PROSE_TAGS | {"li", "td", "th"}
            )
            if not is_template and not is_menu:
                yield from region.blocks()


def _extract_main_text(
    html: str, wrapper: Pattern | None, wrapper_names: set[str] | None
) -> str:
    page = wrappers.parse(html)
    if wrapper:
        rare_names = page.names() - wrapper_names
        anonymised = wrappers.anonymise(page, rare_names) if rare_names else []
        wrappers.match(wrapper, page)
        # Anonymised elements with the same number may be unrelated, so only use host stats if all texts match.
        for slot in (slot for element in anonymised for slot in element.slots()):
            if slot.usage and (
                _is_variable_slot(slot.usage)
                or slot.usage.text_hash != _measure_slot_usage(slot).text_hash
            ):
                slot.usage = None
    for slot in page.slots():
        slot.usage = slot.usage or _measure_slot_usage(slot)
    article = _Region(
        page, sum(_score_slot(slot.usage) for slot in page.slots())
    ).article()
    return " ".join(text for _, text, _ in sorted(article.blocks()))


def _extract_main_texts(htmls: pa.Array, wrappers_as_json: pa.Array) -> pa.Array:
    encoded = wrappers_as_json.dictionary_encode()
    wrapper_by_index = {
        i: Pattern.from_lists(json.loads(text))
        for i, text in enumerate(encoded.dictionary.to_pylist())
    }
    names_by_index = {i: wrapper.names() for i, wrapper in wrapper_by_index.items()}
    pages = zip(htmls.to_pylist(), encoded.indices.to_pylist())
    return pa.array(
        [
            _extract_main_text(html, wrapper_by_index.get(i), names_by_index.get(i))
            for html, i in pages
        ],
        pa.string(),
    )


def with_main_text(
    pages: DataFrame, host_wrappers: DataFrame | None = None
) -> DataFrame:
    """Add a ``text`` column with the main text of each complete ``html`` page.

    Wrappers are inferred from ``pages`` unless ``host_wrappers`` from an earlier crawl is provided.

    The main text is the article and its heading, excluding menus, page headers, footers, sidebars,
    notices, ads, forms, scripts, styles, markup and reader comments. Character references are decoded,
    blocks are trimmed and joined in page order, and whitespace is collapsed to single spaces.

    Null, empty and textless pages produce an empty string. A page whose ``url`` is null or has an
    unknown host is processed without a wrapper. Every row gets a result, including duplicates, and
    empty input gives an empty result. Other columns pass through; an existing ``text`` is replaced.
    """
    use_small_arrow_batches(pages.sparkSession)
    wrapper_lookup = infer_wrappers(pages) if host_wrappers is None else host_wrappers
    host_col = unique_column_name(pages, "host")
    wrapper_col = unique_column_name(pages, "wrapper")
    joined = join_lookup(
        pages.withColumn(host_col, extract_host()),
        wrapper_lookup.select("host", "wrapper").toDF(host_col, wrapper_col),
        [host_col],
        spread_by=["url", "html"],
        how="left",
        extra_bytes=F.octet_length(F.concat(host_col, wrapper_col)),
    )
    main_text = F.arrow_udf(_extract_main_texts, "string")(
        sanitize_text("html"), wrapper_col
    )
    return joined.withColumn("text", main_text).drop(host_col, wrapper_col)
