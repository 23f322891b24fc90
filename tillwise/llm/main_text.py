"""Extract the main text of web pages with a conditional random field (CRF) over their leaf blocks."""

from dataclasses import dataclass
from difflib import SequenceMatcher
from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from tillwise.llm.block_features import CONTENT, PageLayout
from tillwise.llm.chain_crf import SEQUENCE_ARROW_TYPE, SEQUENCE_SCHEMA, ChainCrf
from tillwise.llm.chunks import as_list, apply_chunked_udf
from tillwise.llm.dom import parse_page
from tillwise.llm.frames import text_or_empty
from tillwise.llm.shipping import ship_library
from tillwise.llm.training import SampleLimit

TRAINING_SAMPLE_LIMIT = SampleLimit(rows=2_500, text_bytes=8 << 20)


@dataclass(frozen=True)
class MainTextModel:
    """Classifies each block as main content or boilerplate from its DOM ancestors, text and neighbouring labels."""

    crf: ChainCrf

    @classmethod
    def fit(
        cls,
        pages: DataFrame,
        html_col: str = "html",
        label_col: str = "main_text",
        limit: SampleLimit = TRAINING_SAMPLE_LIMIT,
    ) -> "MainTextModel":
        """Train on a sample of pages capped by ``limit``. Each label is the page's main text, one block per line.

        Pages with a null label are ignored, and duplicates count once. A model trained on no pages extracts nothing.
        """
        ship_library(pages.sparkSession)
        labelled = pages.select(
            text_or_empty(html_col).alias("html"), col(label_col).alias("label")
        ).dropna()
        sequence = arrow_udf(_build_labelled_sequences, SEQUENCE_SCHEMA)(
            "html", "label"
        ).alias("sequence")
        sample = (
            limit.take(labelled, "html")
            .select("digest", sequence)
            .select("digest", "sequence.*")
        )
        return cls(ChainCrf.fit(sample.toArrow().sort_by("digest")))

    def extract(self, pages: DataFrame, html_col: str = "html") -> DataFrame:
        """Add ``text`` (the main content blocks in page order, one per line) and ``n_chars`` (its length in code points).

        The full page is parsed, even if malformed. Character references are decoded and whitespace within a block is
        collapsed to single spaces. A page that is null, empty or has no main content gives an empty string. Duplicate
        rows are preserved and empty input gives empty output. Other columns pass through unchanged, including nulls;
        existing output columns are overwritten.
        """
        text = apply_chunked_udf(
            MainTextModel.main_texts, self, text_or_empty(html_col), "string"
        )
        return pages.withColumn("text", text).withColumn(
            "n_chars", F.length("text").cast("long")
        )

    def main_texts(self, sources: pa.Array) -> pa.Array:
        """Return the main text of each HTML page in a chunk."""
        layouts = (PageLayout(parse_page(html)) for html in as_list(sources))
        return pa.array(
            [
                _join_selected_blocks(
                    layout, self.crf.decode(layout.features(), layout.joined())
                )
                for layout in layouts
            ],
            pa.string(),
        )


def label_by_markup(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add ``main_text`` as a weak label for when manual labels are unavailable, using blocks marked up solely as content.

    The label is null for pages whose markup identifies no content.
    """
    ship_library(pages.sparkSession)
    return pages.withColumn(
        "main_text",
        arrow_udf(_extract_markup_content, "string")(text_or_empty(html_col)),
    )


def _join_selected_blocks(layout: PageLayout, labels: list[bool]) -> str:
    return "\n".join(block.text for block in compress(layout.page.blocks, labels))


def _extract_markup_content(sources: pa.Array) -> pa.Array:
    def extract_content(layout: PageLayout) -> str | None:
        has_article = layout.has_article()
        labels = [
            context.parts == {CONTENT}
            and (block.link_share < 1 or context.block_tag == "h1")
            and ("article" in context.tags or not has_article)
            for block, context in zip(layout.page.blocks, layout.places)
        ]
        return _join_selected_blocks(layout, labels) or None

    return pa.array(
        [extract_content(PageLayout(parse_page(html))) for html in as_list(sources)],
        pa.string(),
    )


def _build_labelled_sequences(sources: pa.Array, main_texts: pa.Array) -> pa.Array:
    def build_sequence(html: str, main_text: str) -> tuple:
        layout = PageLayout(parse_page(html))
        block_texts = [block.text for block in layout.page.blocks]
        label_lines = [" ".join(line.split()) for line in main_text.split("\n")]
        labels = [False] * len(block_texts)
        for start, _, length in SequenceMatcher(
            None, block_texts, label_lines
        ).get_matching_blocks():
            labels[start : start + length] = [True] * length
        return layout.features(), layout.joined(), labels

    return pa.array(
        list(map(build_sequence, as_list(sources), as_list(main_texts))),
        SEQUENCE_ARROW_TYPE,
    )
