"""Main-text extraction from HTML with a graphical model on the DOM tree.

Each node is a *wrapper* around the article, part of its *content*, or *clutter* (boilerplate). Parent-child
potentials propagate evidence: a two-word paragraph is kept because its article is, and a long user comment is
dropped because its section is. A text block is kept if its marginal probability of being content exceeds 0.5.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultcast.llm.batches import map_text_column
from faultcast.llm.dom import Forest
from faultcast.llm.dom_features import extract_node_features
from faultcast.llm.sampling import bounded_sample
from faultcast.llm.tree_crf import TreeCrf, Trees
from faultcast.storage import materialize

WRAPPER, CONTENT, CLUTTER = STATES = range(3)

_PAGES_PER_BATCH = 64
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())


def _build_trees(forest: Forest) -> Trees:
    return Trees(extract_node_features(forest), forest.parents, forest.levels)


def _match_main_text_blocks(forest: Forest, main_texts: Sequence[str]) -> np.ndarray:
    """Return a mask of the nodes that match the blocks of their page's main text, in document order."""
    pending_blocks = [text.split("\n\n")[::-1] for text in main_texts]
    matched = np.zeros(len(forest.nodes), bool)
    for node_idx, node in enumerate(forest.nodes):
        if node.text and pending_blocks[node.page][-1:] == [node.text]:
            matched[node_idx] = bool(pending_blocks[node.page].pop())
    return matched


def label_node_states(forest: Forest, main_texts: Sequence[str]) -> np.ndarray:
    """Label each node as wrapper, content or clutter.

    Nodes without main text are clutter. Nodes with some clutter and all the main text in one child are wrappers.
    """
    is_main_text = _match_main_text_blocks(forest, main_texts)
    n_main, n_blocks = forest.subtree_sums(
        np.column_stack([is_main_text, forest.is_text])
    ).T
    has_all_main_text = (n_main == n_main[forest.roots][forest.pages]) & ~forest.is_text
    is_wrapper = (forest.child_sums(has_all_main_text) > 0) & (n_main < n_blocks)
    return np.select([n_main == 0, is_wrapper], [CLUTTER, WRAPPER], CONTENT)


def _extract_declared_texts(sources: pa.Array) -> pa.Array:
    forest = Forest(sources.to_pylist())
    tags = np.array([node.tag for node in forest.nodes], object)
    in_boilerplate = forest.path_sums(np.isin(tags, list(_BOILERPLATE_TAGS))) > 0
    is_article = (
        (tags == "article") & ~in_boilerplate & (forest.subtree_sums(tags == "h1") > 0)
    )
    in_article = (forest.path_sums(is_article) > 0) & ~in_boilerplate
    ambiguous = (
        in_article
        & ~is_article
        & ((tags == "article") | np.array([bool(node.names) for node in forest.nodes]))
    )
    unambiguous = (
        np.add.reduceat((is_article | ambiguous).astype(int), forest.roots)[
            forest.pages
        ]
        == 1
    )
    declared_texts = forest.texts(in_article & unambiguous)
    return pa.array([text or None for text in declared_texts], pa.string())


def label_pages_from_markup(pages: DataFrame, max_pages: int = 300) -> DataFrame:
    """Build weakly labelled training data: a sample of ``html`` with ``main_text`` taken from semantic markup.

    The label is the text of a page's only ``article`` element with a headline, excluding asides, menus and forms.
    Node names are not interpreted, because the model has to learn their meaning. The label is therefore null
    if the article has a named descendant, whose role is ambiguous, or if the page has no such article.
    """
    sample = bounded_sample(pages.select("html"), "html", max_pages)
    return sample.select(
        "html",
        map_text_column(sample, "html", _extract_declared_texts, "string").alias(
            "main_text"
        ),
    )


@dataclass(frozen=True)
class ContentModel:
    field: TreeCrf

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        max_pages: int = 1500,
        max_page_bytes: int = 100_000,
        steps: int = 400,
    ) -> "ContentModel":
        """Fit the model on ``html`` and ``main_text``, the expected output of :meth:`extract`.

        The model is fitted on a sample of at most ``max_pages`` distinct pages of at most ``max_page_bytes``
        each. Rows with a null in either column are ignored. Raises ``ValueError`` if no rows remain.
        """
        eligible_df = materialize(
            labelled_df.select("html", "main_text").filter(
                F.octet_length("html") <= max_page_bytes
            )
        )
        sample = (
            bounded_sample(eligible_df.dropna(), "html", max_pages)
            .toArrow()
            .sort_by("draw")
        )
        if not sample.num_rows:
            raise ValueError("there is no labelled page to learn from")
        batches = []
        for pages in sample.combine_chunks().to_batches(_PAGES_PER_BATCH):
            forest = Forest(pages["html"].to_pylist())
            batches.append(
                (
                    _build_trees(forest),
                    label_node_states(forest, pages["main_text"].to_pylist()),
                )
            )
        return cls(TreeCrf.fit(batches, len(STATES), steps, decay=1e-4))

    def _main_texts(self, sources: pa.Array) -> pa.Array:
        forest = Forest(sources.to_pylist())
        content_probs = self.field.marginals(_build_trees(forest))[:, CONTENT]
        confidence = np.where(
            forest.is_text, np.maximum(content_probs, 1 - content_probs), 1
        )
        columns = [
            pa.array(forest.texts(content_probs > 0.5)),
            pa.array(np.minimum.reduceat(confidence, forest.roots)),
        ]
        return pa.StructArray.from_arrays(columns, ["text", "confidence"])

    def extract(self, pages: DataFrame, html_col: str = "html") -> DataFrame:
        """Add each page's main ``text`` and its ``confidence``, the marginal of its least certain block.

        Character references are decoded, whitespace and ``<br>`` within a block collapse to one space, and
        blocks are joined in document order by a blank line. Null HTML and pages without content yield an empty
        string. Malformed markup is parsed best-effort, with no length or depth limit. All rows and other columns
        are preserved; existing ``text`` and ``confidence`` columns are overwritten. Empty input gives empty output.
        """
        extracted = map_text_column(
            pages, html_col, self._main_texts, "text string, confidence double"
        )
        return pages.withColumns(
            {"text": extracted["text"], "confidence": extracted["confidence"]}
        )
