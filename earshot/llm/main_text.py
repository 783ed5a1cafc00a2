"""Main text extraction from web pages using line-block text density.

After stripping markup, text lengths are summed over a sliding window of lines. A content region
is a run of windows in which this sum reaches a threshold. It ends when the sum drops to zero.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm.batches import map_texts
from earshot.llm.markup import Line, extract_page_lines

# Restrict extraction to article or main elements if they hold at least this fraction of the text.
MIN_MARKED_FRACTION = 0.2

COPYRIGHT_NOTICE = re.compile(r"©|copyright (?:©|\(c\)|[0-9]{4})", re.IGNORECASE)


@dataclass(frozen=True)
class LineBlockConfig:
    """Settings for line-block text extraction.

    A block of ``window`` lines counts as content if it has at least ``surge_chars`` non-link
    characters. If no block does, the densest blocks are used so that short articles are kept.
    """

    window: int = 3
    surge_chars: int = 100

    def hills(self, lengths: list[int]) -> Iterator[range]:
        """Yield the line range of each run of non-empty blocks that reaches the threshold."""
        block_lengths = [
            sum(lengths[i : i + self.window]) for i in range(len(lengths) + 1)
        ]
        threshold = min(self.surge_chars, max(block_lengths))
        start, reached_threshold = None, False
        for i, block_length in enumerate(block_lengths):
            if block_length:
                start = i if start is None and lengths[i] else start
                reached_threshold |= block_length >= threshold
            else:
                if reached_threshold:
                    yield range(start, i)
                start, reached_threshold = None, False

    def extract(self, html: str) -> str:
        lines = _select_marked_content(extract_page_lines(html))
        regions = self.hills([_content_length(line) for line in lines])
        return "\n\n".join(
            lines[i].text for region in regions for i in region if lines[i].text
        )


def _content_length(line: Line) -> int:
    """Return the text length, excluding links and copyright notices outside an article."""
    if line.depth == 2:
        return len(line.text)
    return (
        0 if COPYRIGHT_NOTICE.match(line.text) else len(line.text) - line.linked_chars
    )


def _select_marked_content(lines: list[Line]) -> list[Line]:
    total = sum(map(_content_length, lines))
    for depth in (2, 1):
        if (
            sum(_content_length(line) for line in lines if line.depth >= depth)
            >= MIN_MARKED_FRACTION * total
        ):
            return [line if line.depth >= depth else Line() for line in lines]
    return lines


def extract_main_text(
    pages_df: DataFrame, config: LineBlockConfig = LineBlockConfig()
) -> DataFrame:
    """Return ``page_id``, ``url`` and the extracted ``text`` for each row of ``pages_df``.

    The full HTML is parsed and text blocks are joined by blank lines. The text is empty if the HTML
    is null, empty or only boilerplate such as menus. Regions tied for peak density are all kept.
    Duplicate rows get identical results, other columns are ignored, and no shuffle is needed.
    """

    def extract_batch(html_batch: pa.Array) -> list[str]:
        return [config.extract(html or "") for html in html_batch.to_pylist()]

    text = map_texts(F.col("html"), extract_batch, pa.string())
    return pages_df.select("page_id", "url", text.alias("text"))
