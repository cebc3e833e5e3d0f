"""Extract article text by inferring each host's template (Arasu and Garcia-Molina, 2003).

A token is a tag or a text block, identified by its DOM path. Tokens with the same occurrence vector
across a host's pages form an equivalence class, and the frequent classes that are consistently
ordered and properly nested make up the template. The remaining content fills the template's slots,
and the article is the slot with the most prose (non-link text) across the host. Tags, class names
and ids decide between similar scores, and are the fallback for hosts without a template.
"""

import json
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    exists,
    expr,
    inline,
    lower,
    make_valid_utf8,
    min_by,
    regexp_extract,
    size,
    sort_array,
    struct,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from demandkit.functions.batches import to_list_array, arrow_batch_udf
from demandkit.llm.columns import pack_columns, unpack_columns, text_or_empty
from demandkit.llm.html_pages import HEADING_TAGS, Page, is_text_token, parse_page
from demandkit.llm.html_slots import (
    Template,
    find_containers,
    extract_main_text,
    prose_of,
)
from demandkit.llm.workers import BoundedCache
from demandkit.sources.folders import materialize

_HOST_PATTERN = r"^\s*(?:(?:[^:/?#]+:)?//)?(?:[^/?#]*@)?([^/?#:]*)"
_TOKEN_STAT_FIELDS = ("place", "token", "count", "slot", "prose")


def extract_text(pages: DataFrame, templates: DataFrame | None = None) -> DataFrame:
    """Add or replace the `text` column with the article extracted from each (url, html) row.

    Character references are decoded, and whitespace within and between blocks is collapsed to one
    space. If `templates` is omitted, they are inferred from `pages`. A page with no host template,
    such as one with a null url, is scored on its own markup and prose; ties go to the first slot.
    Null html, or html without an article, yields an empty string. Duplicate rows are preserved.
    """
    templates = materialize(infer_templates(pages)) if templates is None else templates
    joined = pack_columns(pages, host=_url_host()).join(templates, "host", "left")
    text = _extract(make_valid_utf8(text_or_empty("row.html")), "template")
    return unpack_columns(joined.withColumn("text", text), "text")


def infer_templates(pages: DataFrame, min_share: float = 0.2) -> DataFrame:
    """Return (host, template) rows, with each host's `find_equivalence_classes` result as JSON."""
    template_expr = (
        "to_json(sort_array(collect_list(struct(pages, members)))) AS template"
    )
    return (
        find_equivalence_classes(pages, min_share)
        .groupBy("host")
        .agg(expr(template_expr))
    )


def find_equivalence_classes(pages: DataFrame, min_share: float = 0.2) -> DataFrame:
    """Group tokens by occurrence vector into (host, pages, members) rows.

    Members are sorted by their average position. Pages with the same headings and long blocks are
    deduplicated as recrawls of one article. A class needs at least two tokens, including a tag, and
    must occur on at least two pages and on `min_share` of its host's pages. This bounds a template
    to 1 / `min_share` times the mean token count of a page. Occurrence vectors are stored as sums
    of hashes, which allows map-side aggregation, so no task has to hold all of a host's pages.
    """
    page_summary = _outline(make_valid_utf8(text_or_empty("html"))).alias("outline")
    unique_pages = (
        pages.filter(_url_host() != "")
        .select(
            _url_host().alias("host"),
            xxhash64("url", "html").alias("crawl"),
            page_summary,
        )
        .groupBy("host", col("outline.story"))
        .agg(min_by("outline.tokens", "crawl").alias("tokens"))
    )
    token_stats = materialize(
        unique_pages.select("host", "story", inline("tokens"))
        .groupBy("host", "token")
        .agg(
            count("*").alias("pages"),
            F.sum(F.hash("story", "count")).alias("vector"),
            F.min("slot").alias("slot"),
            *(F.sum(name).alias(name) for name in ("place", "count", "prose")),
        )
        .filter("pages > 1")
    )
    # Token 0 is the root element, which occurs on every page.
    host_page_counts = token_stats.filter("token = 0").selectExpr(
        "host", "pages AS host_pages"
    )
    return (
        token_stats.join(host_page_counts, "host")
        .filter(col("pages") >= min_share * col("host_pages"))
        .groupBy("host", "pages", "vector")
        .agg(sort_array(collect_list(struct(*_TOKEN_STAT_FIELDS))).alias("members"))
        .filter(
            (size("members") > 1) & exists("members", lambda x: ~is_text_token(x.token))
        )
        .drop("vector")
    )


def _url_host() -> Column:
    return lower(regexp_extract(text_or_empty("url"), _HOST_PATTERN, 1))


@arrow_batch_udf(
    f"story long, tokens array<struct<{', '.join(f'{name}: long' for name in _TOKEN_STAT_FIELDS)}>>"
)
def _outline(pages: pa.Array) -> pa.Array:
    parsed_pages = (parse_page(html.as_py()) for html in pages)
    fingerprints, page_stats = zip(
        *(
            (_content_fingerprint(page), _compute_token_stats(page))
            for page in parsed_pages
        )
    )
    token_stats = pa.StructArray.from_arrays(
        list(np.concatenate(page_stats).T), _TOKEN_STAT_FIELDS
    )
    columns = [
        pa.array(fingerprints, pa.int64()),
        to_list_array(token_stats, list(map(len, page_stats))),
    ]
    return pa.StructArray.from_arrays(columns, ["story", "tokens"])


def _content_fingerprint(page: Page) -> int:
    """Hash the headings and long blocks, ignoring digits so counters and dates have no effect."""
    max_prose = max(map(prose_of, page.blocks), default=0)
    key_blocks = (
        b
        for b in page.blocks
        if b.element.tag in HEADING_TAGS or 2 * prose_of(b) > max_prose
    )
    content = "\n".join(block.text for block in key_blocks).encode()
    return xxh3_64_intdigest(content.translate(None, b"0123456789")) >> 1


def _compute_token_stats(page: Page) -> np.ndarray:
    """Return each token's first-occurrence rank, count, enclosing slot and total prose length."""
    containers = find_containers(page)
    prose = Counter()
    slots = {}
    cumulative_prose = list(accumulate(map(prose_of, page.blocks), initial=0))
    for element in page.elements:
        if containers[element] is element:
            prose[element.token] += (
                cumulative_prose[element.end] - cumulative_prose[element.start]
            )
        slots[element.token] = (
            containers[element.parent].token if element.parent else -1
        )
    for block in page.blocks:
        prose[block.token] += prose_of(block)
        slots[block.token] = containers[block.element].token
    counts = enumerate(Counter(page.tokens).items())
    rows = [
        (rank, token, n, slots.get(token, -1), prose[token])
        for rank, (token, n) in counts
    ]
    return np.array(rows, np.int64)


@arrow_batch_udf("string")
def _extract(pages: pa.Array, templates: pa.Array) -> pa.Array:
    template_cache = BoundedCache(
        lambda text: Template(json.loads(text)), limit=200, longest_key=1 << 18
    )
    texts = (
        extract_main_text(
            parse_page(html.as_py()), template_cache[template.as_py() or "[]"]
        )
        for html, template in zip(pages, templates)
    )
    return pa.array(texts, pa.string())
