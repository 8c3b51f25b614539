"""Main text extraction for web pages: a conditional random field labels each leaf block as article or boilerplate."""

from collections.abc import Iterable, Iterator
from itertools import compress, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epimart.llm.batches import iter_chunks, encode_texts
from epimart.llm.columns import text_or_empty
from epimart.llm.crf import Chain, Crf, fit_crf
from epimart.llm.html_blocks import Block, extract_block_features, extract_leaf_blocks
from epimart.llm.html_examples import LabelledPage, generate_labelled_pages

# Training splits a page into chains of at most this many blocks and uses the first two and last
# two. Decoding always treats the whole page as one chain.
_TRAINING_CHAIN_LENGTH = 64

_SAMPLING_BUCKETS = 1 << 40


def extract_main_text(pages: DataFrame, model: Crf) -> DataFrame:
    """Extract each page's article text, removing menus, adverts, forms, comments and other boilerplate.

    Character references are decoded, ASCII whitespace within a block is collapsed to one space, and blocks
    are joined by one space. No shuffle is needed. Every input row produces one output row, including duplicates
    and nulls, and extra columns are ignored. A null or empty page, or one without an article, produces
    empty text. Malformed or truncated markup is parsed on a best-effort basis.

    Returns:
        page_id, url, text, n_chars (text length), n_blocks (in the page) and n_kept_blocks (in the text).
    """

    def extract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            page_blocks = [
                extract_leaf_blocks(html.decode(errors="replace"))
                for html in encode_texts(chunk["text"])
            ]
            article_blocks = [
                list(compress(blocks, model.decode(_build_chain(blocks))))
                for blocks in page_blocks
            ]
            yield pa.record_batch(
                {
                    "page_id": chunk["page_id"],
                    "url": chunk["url"],
                    "text": [
                        " ".join(block.text for block in blocks)
                        for blocks in article_blocks
                    ],
                    "n_blocks": list(map(len, page_blocks)),
                    "n_kept_blocks": list(map(len, article_blocks)),
                }
            )

    html = text_or_empty("html").alias("text")
    df = pages.select(
        F.col("page_id").cast("bigint"), F.col("url").cast("string"), html
    )
    texts = df.mapInArrow(
        extract_batches,
        "page_id bigint, url string, text string, n_blocks bigint, n_kept_blocks bigint",
    )
    return texts.selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "n_blocks",
        "n_kept_blocks",
    )


def fit_extractor(examples: Iterable[LabelledPage]) -> Crf:
    """Train the extraction model on labelled pages."""
    chains = []
    for html, paragraphs in examples:
        blocks, positives = extract_leaf_blocks(html), set(paragraphs)
        features, same_container = _build_chain(blocks)
        starts = range(0, len(blocks), _TRAINING_CHAIN_LENGTH)
        for start in sorted({*starts[:2], *starts[-2:]}):
            span = slice(start, start + _TRAINING_CHAIN_LENGTH)
            chains.append(
                (
                    Chain(features[span], same_container[span]),
                    [block.text in positives for block in blocks[span]],
                )
            )
    return fit_crf(chains)


def bootstrap_extractor(
    pages: DataFrame,
    sample_size: int = 300,
    max_page_bytes: int = 200_000,
    num_layouts: int = 900,
) -> Crf:
    """Train on labels derived from a crawl's markup (see `html_examples`). Training is deterministic.

    Args:
        sample_size, max_page_bytes: limits on the number and size of pages collected for training.
        num_layouts: the number of synthetic pages to generate from the sample's text.
    """
    bucket = F.pmod(F.xxhash64("page_id", "url"), F.lit(_SAMPLING_BUCKETS))
    fraction = 2 * sample_size / max(pages.count(), 1)
    candidates = pages.filter(
        (bucket < fraction * _SAMPLING_BUCKETS)
        & (F.octet_length("html") <= max_page_bytes)
    )
    sample = candidates.orderBy(bucket, "html").select("html").take(sample_size)
    return fit_extractor(
        generate_labelled_pages([html for (html,) in sample], num_layouts)
    )


def _build_chain(blocks: list[Block]) -> Chain:
    containers = [None, *(block.container for block in blocks)]
    return Chain(
        extract_block_features(blocks),
        [previous is current for previous, current in pairwise(containers)],
    )
