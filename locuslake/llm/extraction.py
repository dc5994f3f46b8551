"""Extract the main text of web pages using a conditional random field over their leaf blocks."""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locuslake.llm import arrays
from locuslake.llm.corpus import valid_text
from locuslake.llm.crf import Chain, ChainModel, train_chain_model
from locuslake.llm.html_blocks import (
    EDGE_KINDS,
    Block,
    extract_block_features,
    extract_leaf_blocks,
)
from locuslake.llm.html_layouts import LabelledPage, generate_layout_examples
from locuslake.llm.shipping import distribute_package

MAX_TRAINING_PAGES = 200
MAX_TRAINING_PAGE_BYTES = 1 << 18
N_LAYOUT_EXAMPLES = 600

# Maximum blocks per training chain. The rare page with more is split into multiple chains.
_MAX_CHAIN = 96


def _sample_pages(pages: DataFrame, max_pages: int) -> list[tuple]:
    """Collect up to `max_pages` pages within the size limit, sampled deterministically by hash."""
    eligible = pages.filter(F.octet_length("html").between(1, MAX_TRAINING_PAGE_BYTES))
    page_hashes = (
        eligible.select(F.xxhash64("html").alias("draw")).distinct().orderBy("draw")
    )
    sampled_hashes = [
        page_hash for (page_hash,) in page_hashes.limit(max_pages).collect()
    ]
    return sorted(
        eligible.filter(F.xxhash64("html").isin(sampled_hashes))
        .dropDuplicates(["html"])
        .collect()
    )


def _is_in_landmark(block: Block) -> bool:
    features = block.ancestry.features
    is_headline = block.element.tag == "h1"
    return "in:article" in features and (
        is_headline or "under:furniture" not in features
    )


def _label_by_landmarks(html: str) -> LabelledPage | None:
    """Label a page from its markup if it has exactly one `article` with no link-heavy content."""
    main_blocks = [
        block for block in extract_leaf_blocks(html) if _is_in_landmark(block)
    ]
    has_low_link_density = main_blocks and all(
        2 * block.link_chars < len(block.text) for block in main_blocks
    )
    if has_low_link_density and html.lower().count("<article") == 1:
        return LabelledPage(html, "\n".join(block.text for block in main_blocks))
    return None


def _page_to_chains(page: LabelledPage) -> Iterator[Chain]:
    blocks = extract_leaf_blocks(page.html)
    main_lines = {" ".join(line.split()) for line in page.main_text.split("\n")}
    full_chain = Chain(
        *extract_block_features(blocks), [block.text in main_lines for block in blocks]
    )
    for start in range(0, len(blocks), _MAX_CHAIN):
        yield Chain(*(field[start : start + _MAX_CHAIN] for field in full_chain))


def train_extractor(
    labelled: DataFrame | None = None,
    unlabelled: DataFrame | None = None,
    max_pages: int = MAX_TRAINING_PAGES,
    n_layout_examples: int = N_LAYOUT_EXAMPLES,
) -> ChainModel:
    """Train the extraction model on up to three sources of labelled pages.

    - `labelled` has `html` and its `main_text`, with one line per block.
    - `unlabelled` has `html`. Pages with unambiguous `article` markup are labelled from it.
    - The built-in examples cover layouts that the other two sources may lack.

    From each table, at most `max_pages` pages of at most `MAX_TRAINING_PAGE_BYTES` are collected.
    """
    pages = list(generate_layout_examples(range(n_layout_examples)))
    if labelled is not None:
        labelled_pages = labelled.select(
            valid_text("html").alias("html"), valid_text("main_text")
        )
        pages += [
            LabelledPage(*row) for row in _sample_pages(labelled_pages, max_pages)
        ]
    if unlabelled is not None:
        article_pages = unlabelled.select(valid_text("html").alias("html")).filter(
            "html LIKE '%<article%'"
        )
        pages += filter(
            None,
            (
                _label_by_landmarks(*row)
                for row in _sample_pages(article_pages, max_pages)
            ),
        )
    return train_chain_model(
        list(chain.from_iterable(map(_page_to_chains, pages))), len(EDGE_KINDS)
    )


def main_text(html: str, model: ChainModel) -> str:
    blocks = extract_leaf_blocks(html)
    labels = model.decode(*extract_block_features(blocks))
    return "\n".join(block.text for block, is_main in zip(blocks, labels) if is_main)


def _extract_batches(
    batches: Iterable[pa.RecordBatch], model: ChainModel
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.iter_text_blocks(batches):
        texts = [main_text(html, model) for html in batch["text"].to_pylist()]
        yield batch.drop_columns("text").append_column(
            "text", pa.array(texts, pa.string())
        )


def extract_main_text(pages: DataFrame, model: ChainModel) -> DataFrame:
    """Extract the main text from each page's `html` in a single pass with no shuffle.

    Returns `page_id`, `url`, `text` and `n_chars`. The text has one line per block classified as
    main content, with character references decoded and whitespace collapsed. A `br` ends a block.

    A null or empty page produces empty text, and long pages are processed in full. Null and
    duplicate ids and URLs pass through, and duplicate rows are preserved. A block is excluded if
    its two labels tie. Empty input returns no rows, and other columns are ignored regardless of
    their names.
    """
    distribute_package(pages.sparkSession)
    id_cols = F.col("page_id").cast("long"), F.col("url").cast("string")
    return (
        pages.select(*id_cols, valid_text("html").alias("text"))
        .mapInArrow(
            partial(_extract_batches, model=model),
            "page_id long, url string, text string",
        )
        .withColumn("n_chars", F.length("text").cast("long"))
    )
