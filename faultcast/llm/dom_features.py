"""DOM node features for the content model. All features are language-independent."""

import re
from collections import Counter

import numpy as np

from faultcast.llm.dom import ROOT, TEXT, Forest

# Tags with similar roles share a one-hot feature.
_TAG_GROUPS = (
    ROOT,
    TEXT,
    "p",
    "h1",
    "h2 h3 h4 h5 h6",
    "ul ol dl",
    "li dt dd",
    "table thead tbody tfoot tr",
    "td th caption",
    "blockquote pre figure figcaption",
    "article",
    "main",
    "section",
    "header",
    "nav menu aside footer dialog",
    "form",
)
_TAG_TO_GROUP = {
    tag: group for group, tags in enumerate(_TAG_GROUPS) for tag in tags.split()
}

# Common class, id and role keywords that indicate main content, boilerplate, or either. The ambiguous
# keywords can also be the topic of a section within the article itself.
CONTENT_NAMES = frozenset("article body content entry main post story text".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments contentinfo footer masthead "
    "nav navbar newsletter pagination popup promo replies reply respond sidebar signup sponsored subscribe "
    "toolbar".split()
)
AMBIGUOUS_NAMES = frozenset(
    "alert complementary consent cookie cookies copyright dialog discussion gdpr login menu modal navigation notice "
    "recommended related search share sharing side social sponsor widget".split()
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HEADINGS = frozenset(f"h{level}" for level in range(1, 7))
_SENTENCE_ENDS = tuple(".!?。！？")


def extract_name_hints(forest: Forest) -> np.ndarray:
    """Return four boolean rows flagging each node's ``names`` as content, boilerplate, ambiguous or header.

    Names on headings are ignored, since they are usually anchors generated from the heading text.
    """
    names = ["" if node.tag in _HEADINGS else node.names for node in forest.nodes]
    hints = {}
    for name in set(names):
        words = {word.lower() for word in _NAME_WORD.findall(name)}
        is_boilerplate = bool(words & BOILERPLATE_NAMES)
        is_ambiguous = bool(words & AMBIGUOUS_NAMES)
        hints[name] = (
            bool(words & CONTENT_NAMES) and not is_boilerplate and not is_ambiguous,
            is_boilerplate,
            is_ambiguous,
            "header" in words,
        )
    return np.array([hints[name] for name in names]).T


def extract_node_features(forest: Forest) -> np.ndarray:
    """Return one feature row per node: one-hot tag group, name hints, and text statistics relative to its page."""
    nodes = forest.nodes
    root = forest.roots[forest.pages]
    tag_groups = np.array(
        [_TAG_TO_GROUP.get(node.tag, len(_TAG_GROUPS)) for node in nodes]
    )
    text_stats = np.array(
        [
            (len(n.text), n.link_chars, n.text.endswith(_SENTENCE_ENDS), "©" in n.text)
            for n in nodes
        ]
    )
    is_headline = tag_groups == _TAG_TO_GROUP["h1"]
    is_landmark = np.isin(tag_groups, [_TAG_TO_GROUP["article"], _TAG_TO_GROUP["main"]])
    subtree_totals = forest.subtree_sums(
        np.column_stack([text_stats, forest.is_text, is_headline, is_landmark])
    )
    (
        chars,
        link_chars,
        n_sentences,
        n_copyright_notices,
        n_blocks,
        n_headlines,
        n_landmarks,
    ) = subtree_totals.T
    non_link_chars = chars - link_chars
    inv_n_blocks = 1 / np.maximum(n_blocks, 1)

    # Non-link text length of a node's direct paragraphs, i.e. the children that contain a single text block.
    direct_chars = forest.child_sums(non_link_chars * (n_blocks == 1)) * (n_blocks > 1)
    max_direct_chars = np.maximum.reduceat(direct_chars, forest.roots)[forest.pages]
    sibling_counts = Counter((node.parent, node.tag, node.names) for node in nodes)
    is_repeated = np.array(
        [sibling_counts[node.parent, node.tag, node.names] > 1 for node in nodes]
    ) & (n_blocks > 1)
    link_density = link_chars / np.maximum(chars, 1)
    features = [
        *extract_name_hints(forest),
        np.ones(len(nodes)),
        chars == 0,
        np.log1p(non_link_chars * inv_n_blocks) / 5,
        np.log1p(n_blocks) / 3,
        link_density,
        link_density > 0.8,
        non_link_chars / np.maximum(non_link_chars[root], 1),
        (chars == chars[root]) & (chars > 0),
        direct_chars / np.maximum(max_direct_chars, 1),
        (direct_chars == max_direct_chars) & (direct_chars > 0),
        n_sentences * inv_n_blocks,
        n_copyright_notices * inv_n_blocks,
        n_headlines > 0,
        forest.child_sums(is_headline) > 0,
        (n_headlines == 0) & (n_headlines[root] > 0),
        (n_landmarks == 0) & (n_landmarks[root] > 0),
        is_repeated,
    ]
    return np.column_stack([np.eye(len(_TAG_GROUPS) + 1)[tag_groups], *features])
