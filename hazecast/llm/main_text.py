"""Extract the main text of web pages by removing each host's boilerplate.

Each page is tokenized by splitting its text at tags and numbers, where templates tend to vary. A
token's *support* is the maximum number of the host's pages that share a long substring covering it.
Boilerplate has higher support than the page's content, which may itself be repeated because
articles get copied. Markup heuristics handle the cases that repetition cannot detect, such as
comments or single-page hosts.

The substring search uses only token hashes. Page text is shuffled once, compressed and stripped of
markup.
"""

import pickle
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from hazecast.llm.frames import ScratchSpace, sanitize_utf8, slice_texts
from hazecast.llm.host_repeats import MAX_TOKEN_LENGTH, find_shared_spans
from hazecast.llm.html_blocks import TextBlock, HtmlBlockParser
from hazecast.runtime import materialize

# Sentinel tokens that delimit every page, so their support equals the host's page count.
_PAGE_START, _PAGE_END = (sentinel_id << 8 | MAX_TOKEN_LENGTH for sentinel_id in (1, 2))
_NUMBER_PATTERN = re.compile(r"([0-9][0-9.,:/-]*)")
_HOST_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)


@dataclass(frozen=True)
class ExtractionConfig:
    """Settings for main text extraction.

    A shared substring must have at least ``min_length`` characters. Repeated text within a page's
    content is kept as a quotation, unless it appears on at least ``site_percent`` percent of the
    host's pages and on at least ``site_pages`` pages. If ``use_markup`` is false, only repetition
    is used to detect boilerplate.
    """

    min_length: int = 24
    site_percent: int = 80
    site_pages: int = 5
    use_markup: bool = True

    def __post_init__(self) -> None:
        if not (1 <= self.min_length <= MAX_TOKEN_LENGTH and self.site_pages >= 2):
            raise ValueError(f"Invalid settings: {self}")


def extract_host(url: Column) -> Column:
    """Return the URL's lowercase hostname, or an empty string if it has none."""
    return F.lower(
        F.regexp_extract(F.coalesce(url.cast("string"), F.lit("")), _HOST_PATTERN, 1)
    )


def extract_main_text(
    pages_df: DataFrame,
    config: ExtractionConfig = ExtractionConfig(),
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return each row's ID, URL, main ``text`` and counts of removed blocks.

    ``repeated_blocks`` counts blocks removed as host boilerplate, and ``marked_blocks`` counts
    those removed by markup heuristics alone. The text has one line per block, in page order, with
    character references decoded and consecutive whitespace collapsed to one space.

    Null and empty pages produce empty text. Long or malformed pages are parsed in full. Pages
    without a URL are grouped as one host. Duplicate rows and page copies each produce an output row
    but count as one page. Ties for the main container go to the first one. Empty input produces
    empty output, and other columns are ignored.
    """
    input_df = pages_df.select(
        F.col(id_col).alias("id"),
        F.col(url_col).cast("binary").alias("url"),
        F.xxhash64(extract_host(F.col(url_col))).alias("host"),
        sanitize_utf8(F.col(html_col)).alias("html"),
    )
    passthrough_fields = input_df.select("id", "url").schema.fields

    def build_schema(ddl: str) -> StructType:
        return StructType(passthrough_fields + StructType.fromDDL(ddl).fields)

    def extract_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor()
        for batch in batches:
            for row_slice in slice_texts(batch["blocks"]):
                results = [
                    _extract_page_text(
                        list(map(TextBlock._make, pickle.loads(blocks))), spans, config
                    )
                    for blocks, spans in zip(
                        map(
                            decompressor.decompress,
                            batch["blocks"][row_slice].to_pylist(),
                        ),
                        batch["spans"][row_slice].to_pylist(),
                    )
                ]
                columns = dict(
                    zip(("text", "repeated_blocks", "marked_blocks"), zip(*results))
                )
                yield pa.record_batch(
                    {"id": batch["id"][row_slice], "url": batch["url"][row_slice]}
                    | columns
                )

    streams_df = input_df.drop("id", "url").mapInArrow(
        _extract_token_streams, "host long, page long, tokens binary"
    )
    with ScratchSpace() as scratch:
        distinct_df = scratch.table(streams_df.distinct(), "streams")
        spans_df = materialize(
            find_shared_spans(distinct_df, config.min_length, scratch), "spans"
        )
    serialized_df = input_df.mapInArrow(
        _serialize_pages, build_schema("page long, blocks binary")
    )
    # Avoid a broadcast join because the spans table grows with the number of pages.
    joined_df = serialized_df.join(spans_df.hint("shuffle_hash"), "page", "left")
    schema = build_schema("text string, repeated_blocks long, marked_blocks long")
    result_df = joined_df.mapInArrow(extract_texts, schema).withColumn(
        "url", F.col("url").cast("string")
    )
    return result_df.toDF(id_col, url_col, *result_df.columns[2:])


def _tokenize_block(block: TextBlock) -> list[str]:
    tokens = (
        token.strip() for run in block.runs for token in _NUMBER_PATTERN.split(run)
    )
    return list(filter(None, tokens))


def _encode_token_stream(blocks: list[TextBlock]) -> bytes:
    tokens = [
        xxh3_64_intdigest(f"{block.tag} {token}".encode()) & ~MAX_TOKEN_LENGTH
        | min(len(token), MAX_TOKEN_LENGTH)
        for block in blocks
        for token in _tokenize_block(block)
    ]
    return np.array([_PAGE_START, *tokens, _PAGE_END], "<u8").tobytes()


def _parse_pages(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[list[TextBlock]]]]:
    """Yield batches with ``tokens`` and ``page`` columns added, along with each page's blocks.

    ``page`` is a join key derived from the host and the token stream.
    """
    parser = HtmlBlockParser()
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_texts(batch["html"])
    ):
        pages = [parser.blocks(html or "") for html in chunk["html"].to_pylist()]
        streams = list(map(_encode_token_stream, pages))
        hashes = np.fromiter(map(xxh3_64_intdigest, streams), np.uint64)
        page_keys = pa.array(hashes.view(np.int64) ^ chunk["host"].to_numpy())
        yield chunk.append_column("page", page_keys).append_column(
            "tokens", pa.array(streams)
        ), pages


def _extract_token_streams(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return (
        batch.select(["host", "page", "tokens"]) for batch, _ in _parse_pages(batches)
    )


def _serialize_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    compressor = zstandard.ZstdCompressor()
    for batch, pages in _parse_pages(batches):
        compressed = [
            compressor.compress(pickle.dumps(list(map(tuple, blocks))))
            for blocks in pages
        ]
        yield batch.select(["id", "url", "page"]).append_column(
            "blocks", pa.array(compressed)
        )


class _ScoredBlock(NamedTuple):
    """A block with its index (``place``), character count (``size``) and support.

    ``whole`` is the minimum support of its tokens, and ``most`` is their length-weighted median.
    """

    block: TextBlock
    place: int
    size: int
    whole: int
    most: int

    @property
    def own_size(self) -> float:
        """The number of non-link characters, divided by the block's median support."""
        return max(self.size - self.block.linked, 0) / self.most

    @property
    def is_links(self) -> bool:
        return 2 * self.block.linked > self.size and self.block.tag != "h1"


def _score_blocks(
    blocks: list[TextBlock], spans: list[dict] | None
) -> tuple[list[_ScoredBlock], int]:
    """Return the blocks annotated with their support, and the host's page count."""
    token_lengths = [list(map(len, _tokenize_block(block))) for block in blocks]
    support = [1] * (sum(map(len, token_lengths)) + 2)
    for span in sorted(spans or (), key=lambda span: span["pages"]):
        support[span["first"] : span["first"] + span["length"]] = [
            span["pages"]
        ] * span["length"]
    scored_blocks = []
    support_iter = iter(support[1:])
    for index, (block, lengths) in enumerate(zip(blocks, token_lengths)):
        tokens, size = sorted(zip(islice(support_iter, len(lengths)), lengths)), sum(
            lengths
        )
        cumulative_lengths = accumulate(length for _, length in tokens)
        median_support = next(
            count
            for (count, _), total in zip(tokens, cumulative_lengths)
            if 2 * total >= size
        )
        scored_blocks.append(
            _ScoredBlock(block, index, size, tokens[0][0], median_support)
        )
    return scored_blocks, support[0]


def _select_content_by_markup(
    scored_blocks: list[_ScoredBlock],
) -> tuple[list[_ScoredBlock], bool]:
    """Return the content blocks selected by markup, and whether they are marked up as an article.

    Articles with a title take precedence. Untitled articles may be teasers, so they are selected
    only if they hold more than a third of the page's content, measured by ``own_size``.
    """
    candidates = [b for b in scored_blocks if not b.block.marked]
    candidates = [b for b in candidates if b.block.in_main] or candidates
    titled_articles = {b.block.article for b in candidates if b.block.tag == "h1"} - {0}
    if titled_articles:
        return [b for b in candidates if b.block.article in titled_articles], True
    article_size = sum(b.own_size for b in candidates if b.block.article)
    if 3 * article_size > sum(b.own_size for b in candidates):
        return [b for b in candidates if b.block.article or b.block.tag == "h1"], True
    return candidates, False


def _select_main_blocks(content_blocks: list[_ScoredBlock]) -> list[_ScoredBlock]:
    """Return the non-link blocks of the container with the largest total ``own_size``.

    Containers with a title get triple weight.
    """
    prose_blocks = [b for b in content_blocks if not b.is_links]
    sizes = Counter()
    for b in prose_blocks:
        sizes[b.block.container] += b.own_size
    titled_containers = {b.block.container for b in prose_blocks if b.block.tag == "h1"}
    main_container = max(
        sizes,
        key=lambda c: sizes[c] * (3 if c in titled_containers else 1),
        default=None,
    )
    return [b for b in prose_blocks if b.block.container == main_container]


def _filter_blocks_near_title(
    blocks: list[TextBlock],
    candidates: list[_ScoredBlock],
    main_blocks: list[_ScoredBlock],
) -> list[_ScoredBlock]:
    """Keep the candidates under the lowest common ancestor of the title and the main blocks.

    Candidates in a container with the same style as the main container are also kept.
    """
    last = main_blocks[-1].place
    title_indices = [
        b.place for b in candidates if b.block.tag == "h1" and b.place <= last
    ]
    if not title_indices or title_indices[-1] == last:
        return candidates
    first = min(title_indices[-1], main_blocks[0].place)
    depth = min(block.shared for block in blocks[first + 1 : last + 1])
    while first > 0 and blocks[first].shared >= depth:
        first -= 1
    while last + 1 < len(blocks) and blocks[last + 1].shared >= depth:
        last += 1
    main_style = main_blocks[0].block.style
    return [
        b for b in candidates if first <= b.place <= last or b.block.style == main_style
    ]


def _find_header_footer_indices(
    scored_blocks: list[_ScoredBlock], content_support: int
) -> Iterator[int]:
    """Yield the indices of the repeated blocks at the start and end of the page."""
    for ordered_blocks in (scored_blocks, scored_blocks[::-1]):
        for b in ordered_blocks:
            if b.most <= content_support or b.most < ordered_blocks[0].most:
                break
            yield b.place


def _extract_page_text(
    blocks: list[TextBlock], spans: list[dict] | None, config: ExtractionConfig
) -> tuple[str, int, int]:
    """Return the main text and the counts of blocks removed by repetition and by markup alone."""
    scored_blocks, host_page_count = _score_blocks(blocks, spans)
    content_blocks, has_article = (
        _select_content_by_markup(scored_blocks)
        if config.use_markup
        else (scored_blocks, False)
    )
    main_blocks = _select_main_blocks(content_blocks)
    # The page's content has a support of 1 unless the article is duplicated on other pages.
    content_support = min((b.whole for b in main_blocks), default=1)
    site_threshold = max(config.site_pages, host_page_count * config.site_percent / 100)
    if content_support >= site_threshold and not has_article:
        main_blocks, content_support = [], 1
    if has_article:
        body_indices = {b.place for b in content_blocks if b.block.article}
    else:
        body_indices = (
            set(range(main_blocks[0].place, main_blocks[-1].place + 1))
            if main_blocks
            else set()
        )
    content_containers = {
        b.block.container
        for b in content_blocks
        if b.most <= content_support and b.own_size
    }
    header_footer_indices = set(
        _find_header_footer_indices(scored_blocks, content_support)
    ).difference(body_indices if has_article else ())

    def is_boilerplate(b: _ScoredBlock) -> bool:
        within_content = (
            b.place in body_indices or b.block.container in content_containers
        )
        return (
            b.whole >= site_threshold
            or b.place in header_footer_indices
            or not within_content
        )

    boilerplate_indices = {
        b.place for b in scored_blocks if b.most > content_support and is_boilerplate(b)
    }
    output_blocks = [b for b in content_blocks if b.place not in boilerplate_indices]
    if config.use_markup:
        output_blocks = [
            b for b in output_blocks if b.place in body_indices or not b.is_links
        ]
        if main_blocks and not has_article:
            output_blocks = _filter_blocks_near_title(
                blocks, output_blocks, main_blocks
            )
    text = "\n".join(b.block.text for b in output_blocks)
    return (
        text,
        len(boilerplate_indices),
        len(scored_blocks) - len(boilerplate_indices) - len(output_blocks),
    )
