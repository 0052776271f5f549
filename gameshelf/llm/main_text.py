"""Extract the main text of a web page, removing boilerplate such as menus, adverts and comments.

Tasks split pages into blocks and compute their features. A decision tree, trained on a small table
of labelled pages, then runs as a Spark expression over each page's blocks. No shuffle is needed.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    expr,
    inline,
    length,
    split,
    transform,
    xxhash64,
)

from gameshelf.functions.markup import collapse_whitespace
from gameshelf.llm.decision_tree import Tree, tree_to_sql, grow_tree
from gameshelf.llm.documents import unwrap_document, whole_text, wrap_document
from gameshelf.llm.html_blocks import FEATURES, extract_block_features
from gameshelf.llm.tasks import chunked_arrow_udf

MAX_LABELLED_PAGES = 2_000
TREE_DEPTH = 10
LEAF_COST = 2.5

_BLOCKS_SPARK_TYPE = (
    f"ARRAY<STRUCT<text: STRING, {', '.join(f'{name}: FLOAT' for name in FEATURES)}>>"
)
_BLOCK_ARROW_TYPE = pa.struct(
    [("text", pa.string()), *((name, pa.float32()) for name in FEATURES)]
)


def extract_page_blocks(html: Column | str = "html") -> Column:
    """Return a page's blocks in order, each with its ``text`` and the ``html_blocks`` features."""

    def parse_pages(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_block_features(page) for page in pages.to_pylist()],
            pa.list_(_BLOCK_ARROW_TYPE),
        )

    return chunked_arrow_udf(parse_pages, _BLOCKS_SPARK_TYPE)(whole_text(html))


def train_block_tree(labelled: DataFrame, max_pages: int = MAX_LABELLED_PAGES) -> Tree:
    """Train a block classifier on pages' ``html`` and their main ``text``, one block per line.

    Training uses at most ``max_pages`` distinct pages, sampled by hash. A page with null text is
    treated as unlabelled. Blank lines are ignored and whitespace within a line is normalised.
    If there are no training blocks, the tree keeps every block.
    """
    pages = labelled.filter("text IS NOT NULL").select("html", "text").distinct()
    table = (
        pages.orderBy(xxhash64("html", "text"))
        .limit(max_pages)
        .select(
            extract_page_blocks().alias("blocks"),
            _normalised_lines("text").alias("wanted"),
        )
        .select(inline("blocks"), "wanted")
        .select(*FEATURES, expr("array_contains(wanted, text)"))
        .toArrow()
    )
    *features, labels = (column.to_numpy() for column in table.columns)
    return grow_tree(np.column_stack(features), labels, FEATURES, TREE_DEPTH, LEAF_COST)


def extract_main_text(pages: DataFrame, tree: Tree) -> DataFrame:
    """Add or replace ``text`` and ``n_chars``, using the blocks of ``html`` that the tree keeps.

    Character references are decoded once. Whitespace within a block, including a single line
    break, collapses to one space, and blocks are joined by one newline. Scripts, styles, comments
    and the content of form controls are always excluded.

    Rows are processed independently, so duplicates are kept and empty input returns no rows. A null
    or empty page, or one without an article, gets an empty text. A page of any length is parsed in
    full, in linear time, and needs worker memory of tens of times its size.
    """
    main_blocks_sql = f"filter(blocks, block -> {tree_to_sql(tree, 'block')}).text"
    rows = wrap_document(pages, blocks=extract_page_blocks()).withColumn(
        "text", array_join(expr(main_blocks_sql), "\n")
    )
    return unwrap_document(
        rows, text=col("text"), n_chars=length("text").cast("bigint")
    )


def evaluate_tree(labelled: DataFrame, tree: Tree) -> DataFrame:
    """Return one row of metrics on how well a tree extracts the labelled ``text`` from ``html``.

    ``pages`` counts the evaluated pages and ``exact_pages`` the exact matches. ``precision`` and
    ``recall`` are computed over each page's distinct blocks, and are null if there are none. Pages
    with null text are excluded.
    """
    pages = labelled.filter("text IS NOT NULL").select(
        "html", _normalised_lines("text").alias("wanted")
    )
    true_positives_sql = "sum(size(array_intersect(found, wanted)))"
    return (
        extract_main_text(pages, tree)
        .select("wanted", _normalised_lines("text").alias("found"))
        .selectExpr(
            "count(*) AS pages",
            "count_if(found = wanted) AS exact_pages",
            f"try_divide({true_positives_sql}, sum(size(array_distinct(found)))) AS precision",
            f"try_divide({true_positives_sql}, sum(size(array_distinct(wanted)))) AS recall",
        )
    )


def _normalised_lines(text_col: str) -> Column:
    """Split a text into non-empty lines, with whitespace collapsed as it is in blocks."""
    lines = transform(split(text_col, "\n"), lambda line: collapse_whitespace(line))
    return array_remove(lines, "")
