"""Extract main text by diffing each page against its nearest neighbour on the same host.

Each host's paths are range-sorted, so the nearest path is always the previous or next one. The sort
carries line hashes rather than HTML, and no step groups by host alone, so one host can dominate the
crawl without causing skew. Each page is then joined to its two neighbours and aligned with the nearer
one by longest common subsequence, and the shared lines are removed as the site's template.
"""

import zlib
from os.path import commonprefix

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortline.llm import urls
from cohortline.llm.alignment import lcs_indices
from cohortline.llm.article import extract_article_text
from cohortline.llm.batches import as_bytes, sliced_udf
from cohortline.llm.frames import fields, checkpoint_and_cleanup
from cohortline.llm.markup import Page
from cohortline.operators.numbering import add_ordered_row_numbers

# A neighbour with the same title and at least this share of a page's text is a duplicate, not a template.
DUPLICATE_THRESHOLD = 0.8

_OUTLINE_TYPE = pa.struct({"title": pa.int32(), "lines": pa.list_(pa.int32())})
_EXTRACTION_TYPE = pa.struct(
    {"text": pa.string(), "partner_id": pa.int64(), "n_shared_lines": pa.int64()}
)


def _digest(text: str) -> int:
    return zlib.crc32(text.encode()) - (1 << 31)


def _build_outline(page: Page) -> tuple[int | None, list[int]]:
    return _digest(page.title) if page.title else None, [
        _digest(line.text) for line in page.lines
    ]


def _build_outlines(sources: pa.Array) -> pa.Array:
    return pa.array(
        [_build_outline(Page(source or "")) for source in sources.to_pylist()],
        _OUTLINE_TYPE,
    )


def _compress(sources: pa.Array) -> pa.Array:
    return pa.array(
        map(zstandard.ZstdCompressor(level=1).compress, as_bytes(sources).to_pylist()),
        pa.binary(),
    )


def _diff_page(
    page: Page, path: str, neighbours: list[dict]
) -> tuple[str, int | None, int]:
    title_hash, line_hashes = _build_outline(page)
    line_lengths = [len(line.text) for line in page.lines]
    partners = []
    for neighbour in sorted(
        neighbours,
        key=lambda other: (-len(commonprefix([path, other["path"]])), other["path"]),
    ):
        shared = lcs_indices(line_hashes, neighbour["lines"])
        same_title = title_hash is not None and title_hash == neighbour["title"]
        if sum(line_lengths[idx] for idx in shared) < (
            DUPLICATE_THRESHOLD if same_title else 1
        ) * sum(line_lengths):
            partners.append((neighbour["page_id"], shared))
    partner_id, shared = partners[0] if partners else (None, set())
    shared_by_all = shared.intersection(*[indices for _, indices in partners])
    return extract_article_text(page, shared, shared_by_all), partner_id, len(shared)


def _diff_pages(packed: pa.Array, paths: pa.Array, neighbours: pa.Array) -> pa.Array:
    decompressed = map(zstandard.ZstdDecompressor().decompress, packed.to_pylist())
    rows = zip(decompressed, paths.to_pylist(), neighbours.to_pylist())
    return pa.array(
        [
            _diff_page(Page(html.decode()), path, adjacent or [])
            for html, path, adjacent in rows
        ],
        _EXTRACTION_TYPE,
    )


def _host_and_path() -> list[Column]:
    return [
        urls.host(F.col("url")).alias("host"),
        urls.path(F.col("url")).alias("path"),
    ]


def _find_neighbours(pages: DataFrame) -> DataFrame:
    """Return the outlines (title and line hashes) of the previous and next path for each ``host`` and ``path``.

    Pages with the same host and path are deduplicated, keeping the lowest ``page_id``.
    """
    valid_pages = pages.select("page_id", "html", *_host_and_path()).filter(
        "host != '' AND html != ''"
    )
    outlines = valid_pages.select(
        "host",
        "path",
        "page_id",
        fields(sliced_udf(_build_outlines, _OUTLINE_TYPE)("html")),
    )
    deduped = outlines.groupBy("host", "path").agg(
        F.min(F.struct("page_id", "path", "title", "lines")).alias("page")
    )
    numbered = add_ordered_row_numbers(deduped, ["host", "path"], "place")
    shifted = numbered.select(
        "host",
        F.explode(F.array(F.col("place") - 1, F.col("place") + 1)).alias("place"),
        "page",
    )
    neighbours = shifted.groupBy("host", "place").agg(
        F.collect_list("page").alias("neighbours")
    )
    return checkpoint_and_cleanup(
        numbered.select("host", "place", "path")
        .join(neighbours, ["host", "place"])
        .drop("place")
    )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, ``text``, ``partner_id`` and ``n_shared_lines`` for every row's ``html``.

    ``text`` has one line per block, with character references decoded and whitespace collapsed. The
    partner is the neighbour whose path has the longer common prefix (the earlier one in a tie), excluding
    duplicates of the page. A page with no partner (the only page on its host, one with only duplicate
    neighbours, or one with a null or hostless URL) is cleaned using only its markup.

    Pages are never truncated; null or empty HTML produces an empty text. Duplicate rows and repeated
    captures of a URL each produce an output row and are never each other's partners. Null ids are passed
    through, extra columns are ignored, and empty input returns an empty result.
    """
    # HTML compresses far better with zstd than with the shuffle codec.
    compressed = pages.select(
        "page_id",
        "url",
        *_host_and_path(),
        sliced_udf(_compress, pa.binary())("html").alias("packed")
    )
    joined = compressed.join(_find_neighbours(pages), ["host", "path"], "left")
    return joined.select(
        "page_id",
        "url",
        fields(
            sliced_udf(_diff_pages, _EXTRACTION_TYPE)("packed", "path", "neighbours")
        ),
    )
