"""Main-text extraction by comparing each page with its neighbours in URL order.

Pages with similar paths on a site share a template. Their lines are aligned by longest common
subsequence, and the shared lines are removed as boilerplate. Ads and menus that vary between pages
cannot be detected this way, so elements marked up as such are filtered out first.

Only line hashes are compared. Pages are ranked globally across range partitions and compared in
tiles of consecutive ranks, which spreads a large host over many tasks.
"""

from array import array
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    sequence,
    spark_partition_id,
)

from sendtally.llm.batches import Batches, slice_batches, map_batches
from sendtally.llm.frames import materialize
from sendtally.llm.html_lines import PageLines, extract_page_lines
from sendtally.operators.keyed import sum_preceding

NUM_NEIGHBOURS = 6

_URL_PATTERN = r"(?s)^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:]*)[^/?#]*([^#]*)"
_OUTLINE_SCHEMA = "outline binary, host string, path string, declared boolean, lines binary, sizes binary"

# With fewer than _QUORUM neighbours, a page that shares more than _VERSION_SHARE of its text with
# them is treated as a near-duplicate and left intact.
_QUORUM, _VERSION_SHARE = 3, 0.8


class PageOutline(NamedTuple):
    """The hash and the length of each line of a page."""

    lines: Sequence[int]
    sizes: Sequence[int]
    declared: bool


def extract_main_text(pages: DataFrame, tile_pages: int = 500) -> DataFrame:
    """Extract each page's main text by removing its site's template lines.

    Returns one row per input row with ``page_id``, ``url``, ``text`` and ``n_shared_lines``, the
    number of lines removed. Lines are joined by a single newline, and a null or empty page yields
    empty text. A page with no host, or the only page on its host, has no neighbours and is cleaned
    using its markup alone.

    Pages with the same host and lines are deduplicated before comparison, so duplicate rows and
    mirrors are not mistaken for boilerplate. Ties on path are broken by content. Other columns are
    ignored. ``tile_pages`` sets the number of pages per tile and does not affect the result.
    """
    url = col("url").cast("string")
    normalized = pages.select(
        col("page_id").cast("long").alias("page_id"),
        url.alias("url"),
        coalesce(lower(regexp_extract(url, _URL_PATTERN, 1)), lit("")).alias("host"),
        regexp_extract(url, _URL_PATTERN, 2).alias("path"),
        coalesce(col("html").cast("string"), lit("")).alias("html"),
    )
    pages_with_host = normalized.filter(col("host") != "").select(
        "host", "path", "html"
    )
    outlines = (
        map_batches(pages_with_host, _extract_outlines, _OUTLINE_SCHEMA)
        .groupBy("outline", "host", "declared", "lines", "sizes")
        .agg(F.min("path").alias("path"))
    )
    tiles = _assign_tiles(materialize(outlines), tile_pages).groupBy("tile")
    shared = materialize(
        tiles.applyInArrow(
            _find_shared_lines_in_tile, "outline binary, shared array<int>"
        )
    )
    texts = map_batches(
        normalized.drop("path"),
        _extract_compressed_texts,
        "page_id long, url string, outline binary, text binary",
    )
    joined = texts.join(shared.hint("shuffle_hash"), "outline", "left")
    return map_batches(
        joined,
        _remove_shared_lines,
        "page_id long, url string, text string, n_shared_lines int",
    )


def find_template_lines(
    page: PageOutline, neighbours: Sequence[PageOutline]
) -> list[int]:
    """Return the indices of the template lines that a page shares with its neighbours.

    A line must align with at least half of the neighbours, which guards against a single neighbour
    quoting the page. If the markup declares an article, a line must align with all
    ``NUM_NEIGHBOURS`` neighbours, and the shared lines may cover at most half of the article.
    """
    votes = Counter(
        i
        for other in neighbours
        for i in longest_common_subsequence(page.lines, other.lines)
    )
    min_votes = NUM_NEIGHBOURS if page.declared else len(neighbours) / 2
    shared = sorted(i for i, count in votes.items() if count >= min_votes)
    max_shared_ratio = (
        0.5 if page.declared else _VERSION_SHARE if len(neighbours) < _QUORUM else 1
    )
    return (
        shared
        if sum(page.sizes[i] for i in shared) <= max_shared_ratio * sum(page.sizes)
        else []
    )


def longest_common_subsequence(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the indices in ``left`` of a longest common subsequence (Hunt and Szymanski, 1977).

    Runtime scales with the number of matching line pairs. The common prefix and suffix, which
    contain most template lines, are matched directly.
    """
    common = set(left).intersection(right)
    left_indices = [i for i, line in enumerate(left) if line in common]
    right_lines = [line for line in right if line in common]
    prefix_len, tail = 0, []
    while (
        prefix_len < min(len(left_indices), len(right_lines))
        and left[left_indices[prefix_len]] == right_lines[prefix_len]
    ):
        prefix_len += 1
    while (
        prefix_len < min(len(left_indices), len(right_lines))
        and left[left_indices[-1]] == right_lines[-1]
    ):
        tail.append(left_indices.pop())
        right_lines.pop()

    positions = defaultdict(list)
    for right_idx, line in enumerate(right_lines[prefix_len:]):
        positions[line].append(right_idx)
    ends: list[int] = []
    chains: list[tuple | None] = [None]
    for left_idx in left_indices[prefix_len:]:
        for right_idx in reversed(positions[left[left_idx]]):
            length = bisect_left(ends, right_idx)
            if length == len(ends) or right_idx < ends[length]:
                ends[length : length + 1] = [right_idx]
                chains[length + 1 : length + 2] = [(left_idx, chains[length])]
    chain = chains[-1]
    while chain:
        left_idx, chain = chain
        tail.append(left_idx)
    return left_indices[:prefix_len] + tail[::-1]


def _parsed(batch: pa.RecordBatch) -> Iterator[tuple[bytes, PageLines, bytes]]:
    """Yield each page's outline key, parsed lines and newline-joined UTF-8 text."""
    for host, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
        page = extract_page_lines(html)
        text = "\n".join(page.lines).encode()
        yield xxhash.xxh3_128_digest(
            f"{host}/{page.declared}/".encode() + text
        ), page, text


def _extract_outlines(batches: Batches) -> Batches:
    def build_outline(key: bytes, page: PageLines, text: bytes) -> tuple:
        hashes = b"".join(map(xxhash.xxh3_64_digest, text.splitlines()))
        return key, page.declared, hashes, array("I", map(len, page.lines)).tobytes()

    for batch in slice_batches(batches, "html"):
        keys, *outline_columns = map(
            list, zip(*(build_outline(*page) for page in _parsed(batch)))
        )
        names = ["outline", "host", "path", "declared", "lines", "sizes"]
        yield pa.record_batch(
            [keys, batch["host"], batch["path"], *outline_columns], names
        )


def _assign_tiles(outlines: DataFrame, tile_size: int) -> DataFrame:
    """Assign each outline to its ``own`` tile and replicate it to tiles containing its neighbours."""
    sort_keys = ["host", "path", "outline"]
    partitioned = outlines.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    numbered = materialize(
        partitioned.withColumns(
            {"part": spark_partition_id(), "id": monotonically_increasing_id()}
        )
    )
    # One offset per partition converts partition-local ids to global ranks.
    partition_offsets = numbered.groupBy("part").agg(
        (sum_preceding(F.count("*"), [], ["part"]) - F.min("id")).alias("shift")
    )
    rank = col("id") + col("shift")
    first_tile, own_tile, last_tile = (
        floor((rank + delta) / tile_size)
        for delta in (-NUM_NEIGHBOURS, 0, NUM_NEIGHBOURS)
    )
    return (
        numbered.join(broadcast(partition_offsets), "part")
        .withColumn("tile", explode(sequence(first_tile, last_tile)))
        .withColumns({"rank": rank, "own": col("tile") == own_tile})
        .drop("part", "id", "shift", "path")
    )


def _find_shared_lines_in_tile(tile: pa.Table) -> pa.Table:
    rows_by_host = defaultdict(list)
    for row in tile.sort_by("rank").to_pylist():
        rows_by_host[row["host"]].append(row)
    shared_by_outline = {}
    for rows in rows_by_host.values():
        pages = [
            PageOutline(
                array("Q", row["lines"]).tolist(),
                array("I", row["sizes"]),
                row["declared"],
            )
            for row in rows
        ]
        for i in (i for i, row in enumerate(rows) if row["own"]):
            window_start = max(
                0, min(i - NUM_NEIGHBOURS // 2, len(pages) - 1 - NUM_NEIGHBOURS)
            )
            neighbours = (
                pages[window_start:i] + pages[i + 1 : window_start + NUM_NEIGHBOURS + 1]
            )
            if shared := find_template_lines(pages[i], neighbours):
                shared_by_outline[rows[i]["outline"]] = shared
    shared_lines = pa.array(shared_by_outline.values(), pa.list_(pa.int32()))
    return pa.table(
        {
            "outline": pa.array(shared_by_outline.keys(), pa.binary()),
            "shared": shared_lines,
        }
    )


def _extract_compressed_texts(batches: Batches) -> Batches:
    """Extract and compress page texts, cutting the only large shuffle to about two thirds its size."""
    compress = zstandard.ZstdCompressor(level=1).compress
    for batch in slice_batches(batches, "html"):
        keys, texts = map(
            list, zip(*((key, compress(text)) for key, _, text in _parsed(batch)))
        )
        names = ["page_id", "url", "outline", "text"]
        yield pa.record_batch([batch["page_id"], batch["url"], keys, texts], names)


def _remove_shared_lines(batches: Batches) -> Batches:
    decompress = zstandard.ZstdDecompressor().decompress

    def remove_lines(compressed: bytes, shared: set[int]) -> bytes:
        lines = decompress(compressed).split(b"\n")
        return b"\n".join(line for i, line in enumerate(lines) if i not in shared)

    for batch in slice_batches(batches):
        shared = [set(positions or ()) for positions in batch["shared"].to_pylist()]
        texts = pa.array(
            map(remove_lines, batch["text"].to_pylist(), shared), pa.string()
        )
        columns = [
            batch["page_id"],
            batch["url"],
            texts,
            pa.array(map(len, shared), pa.int32()),
        ]
        yield pa.record_batch(columns, ["page_id", "url", "text", "n_shared_lines"])
