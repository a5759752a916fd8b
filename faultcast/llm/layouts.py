"""Synthetic labelled pages in common web layouts, used to bootstrap the content model without manual labels.

Training only on pages with semantic markup does not generalise to pages without it. These examples place filler
text in semantic elements, in ``div`` elements with or without descriptive class names, and in tables, surrounded
by typical boilerplate. The model has no lexical features, so the filler only varies in length and punctuation.
"""

import random
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from faultcast.session import create_local_df

_FILLER_WORDS = "lorem ipsum dolor sit amet consectetur adipiscing elit sed do eiusmod tempor ut labore et magna".split()
# Anchor IDs for article sections. Some share a word with boilerplate class names.
_ANCHORS = "background methods results discussion related-work informed-consent search-strategy social-impact".split()


class _SyntheticPage:
    """Builder for one random page. ``main`` collects the article's text blocks as they are generated."""

    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._semantic, self._named = self._random.choice(
            [(1, 0.5), (1, 1), (0.5, 1), (0, 1), (0, 0.6), (0, 0)]
        )
        self._interrupted = self._random.choice([0, 0, 0, 0.7])
        self.main: list[str] = []

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _some(self, min_count: int, max_count: int, builder: Callable[[], str]) -> str:
        return "".join(
            builder() for _ in range(self._random.randint(min_count, max_count))
        )

    def _any(self, *builders: Callable[[], str]) -> str:
        return self._random.choice(builders)()

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self._random.choices(
                _FILLER_WORDS, k=self._random.randint(min_words, max_words)
            )
        )

    def _prose(self) -> str:
        return self._words(
            *self._random.choice([(1, 6), (5, 30), (20, 80), (40, 160)])
        ) + "." * self._chance(0.85)

    def _kept(self, text: str) -> str:
        self.main.append(text := f"{len(self.main)} {text}")
        return text

    def _box(
        self, tag: str, css_class: str, inner_html: str, marked: bool = False
    ) -> str:
        """Wrap HTML in a container in the page's style. ``marked`` forces a semantic tag or descriptive class."""
        tag = tag if self._chance(self._semantic) else "div"
        is_descriptive = self._chance(self._named) or (
            marked and tag in ("div", "section")
        )
        return f'<{tag} class="{css_class if is_descriptive else f"c{sum(css_class.encode())}"}">{inner_html}</{tag}>'

    def _link(self, max_words: int = 2) -> str:
        return f'<a href="#">{self._words(1, max_words)}</a>'

    def _links(self, max_words: int = 2) -> str:
        if self._chance(0.7):
            return (
                "<ul>"
                + self._some(2, 7, lambda: f"<li>{self._link(max_words)}</li>")
                + "</ul>"
            )
        return self._some(2, 6, lambda: self._link(max_words) + " | ")

    def _line(self, text: str) -> str:
        return f"<p>{text}</p>" if self._chance(0.5) else text

    def _menu(self) -> str:
        return self._box("nav", "menu", self._links())

    def _masthead(self) -> str:
        site_name = self._any(self._link, lambda: self._words(1, 3))
        title = self._random.choice(
            [f"<h1>{site_name}</h1>", f"<div>{site_name}</div>", site_name]
        )
        tagline = self._some(0, 1, lambda: f"<p>{self._words(3, 9)}</p>")
        return self._box(
            "header", "header", title + tagline + self._some(0, 1, self._menu)
        )

    def _notice(self, marked: bool = False) -> str:
        text = self._line(self._words(2, 45) + ". " + self._some(0, 1, self._link))
        if self._chance(0.15) and "<p>" not in text:
            return f'<p class="notice">{text}</p>'
        return self._box(
            "div",
            self._random.choice(["advert", "advert", "cookie-consent"]),
            text,
            marked,
        )

    def _form(self) -> str:
        return f"<form>{self._some(0, 1, self._heading)}{self._line(self._words(1, 25))}<input></form>"

    def _heading(self) -> str:
        return f"<h3>{self._words(1, 4)}</h3>"

    def _teaser(self) -> str:
        return self._box(
            "article", "post", f"<h3>{self._link(8)}</h3><p>{self._words(8, 30)}.</p>"
        )

    def _sidebar(self, marked: bool = False) -> str:
        builders = (
            self._teaser,
            lambda: self._links(7),
            lambda: self._line(f"{self._words(8, 60)}."),
            self._form,
        )
        inner_html = self._some(0, 1, self._heading) + self._some(
            1, 3, lambda: self._any(*builders)
        )
        return self._box(
            "aside",
            "sidebar" if marked else self._random.choice(["sidebar", "related"]),
            inner_html,
            marked,
        )

    def _comment(self) -> str:
        author = self._some(
            0,
            1,
            lambda: f"<div>{self._any(self._link, lambda: self._words(1, 4))}</div>",
        )
        body = self._some(1, 2, lambda: f"<p>{self._prose()}</p>")
        body = self._box("div", "text", body) if self._chance(0.3) else body
        return self._box(
            self._random.choice(["article", "div"]), "comment", author + body
        )

    def _comments(self, marked: bool = False) -> str:
        build_comment = (
            self._comment if self._chance(0.8) else lambda: f"<p>{self._prose()}</p>"
        )
        inner_html = (
            self._some(0, 1, self._heading)
            + self._some(1, 6, build_comment)
            + self._some(0, 1, self._form)
        )
        return self._box("section", "comments", inner_html, marked)

    def _legal(self) -> str:
        return self._line(
            "© " * self._chance(0.6)
            + self._words(2, 30)
            + ". "
            + self._some(0, 1, self._link)
        )

    def _footer(self, marked: bool = False) -> str:
        return self._box(
            "footer", "footer", self._some(0, 1, self._links) + self._legal(), marked
        )

    def _paragraph(self, tag: str = "p") -> str:
        words = self._kept("© " * self._chance(0.02) + self._prose()).split(" ")
        n_link_words = self._random.choice([0, 0, 0, self._random.randint(1, 8)])
        return f'<{tag}><a href="#">{" ".join(words[:n_link_words])}</a> {" ".join(words[n_link_words:])}</{tag}>'

    def _items(self, tag: str, max_words: int) -> str:
        return self._some(
            2, 4, lambda: f"<{tag}>{self._kept(self._words(1, max_words))}</{tag}>"
        )

    def _subheading(self) -> str:
        return f"<h2>{self._kept(self._words(1, 7))}</h2>"

    def _section(self) -> str:
        tag = self._random.choice(["section", "section", "div"])
        anchor = self._random.choice(_ANCHORS)
        return f'<{tag} id="{anchor}">{self._subheading()}{self._some(1, 3, self._paragraph)}</{tag}>'

    def _block(self, tag: str) -> str:
        block = self._insert() if self._chance(0.35) else self._paragraph(tag)
        return block + (self._interruption() if self._chance(self._interrupted) else "")

    def _interruption(self) -> str:
        marked = [
            partial(builder, marked=True)
            for builder in (self._notice, self._notice, self._sidebar)
        ]
        return self._any(*marked, self._menu, self._form)

    def _insert(self) -> str:
        """Generate a non-paragraph block inside the article, either main content or boilerplate."""
        return self._any(
            self._subheading,
            lambda: f"<ul>{self._items('li', 15)}</ul>",
            lambda: "<table>"
            + self._some(1, 3, lambda: f"<tr>{self._items('td', 3)}</tr>")
            + "</table>",
            lambda: f"<blockquote>{self._line(self._kept(self._prose()))}</blockquote>",
            self._section,
            self._section,
            lambda: self._kept(self._prose()) + "<hr>",
            self._interruption,
        )

    def _article(self, bare: float = 0.08) -> str:
        title_tag = self._random.choice(["h1", "h1", "h1", "h2"])
        paragraph_tag = self._random.choice(["p"] * 7 + ["div"])
        title = (
            f"<{title_tag}>{self._kept(self._words(1, 12))}</{title_tag}>"
            if self._chance(0.85)
            else ""
        )
        title = (
            self._box("header", "post-header", title)
            if title and self._chance(0.2)
            else title
        )
        max_extra_blocks = self._random.choice([1, 4, 12])
        body = self._paragraph(paragraph_tag) + self._some(
            0, max_extra_blocks, lambda: self._block(paragraph_tag)
        )
        body = self._box("div", "entry-content", body) if self._chance(0.3) else body
        trailing_builders = [
            builder
            for builder in (self._footer, self._comments)
            if self._chance(self._interrupted or 0.15)
        ]
        trailing_html = "".join(builder(marked=True) for builder in trailing_builders)
        if self._chance(bare):
            return title + body + trailing_html
        return self._box(
            self._random.choice(["article", "article", "main"]),
            "post",
            title + body + trailing_html,
        )

    def _table(self) -> str:
        """Generate a legacy table-based layout, with all content in the cells of one table."""
        cells = [
            self._article(bare=0.7),
            self._links(),
            self._some(0, 1, self._sidebar),
        ]
        content_row = "<td>".join(self._random.sample(cells, len(cells)))
        rows = filter(
            None,
            [
                self._some(0, 1, self._masthead),
                content_row,
                self._some(0, 1, self._legal),
            ],
        )
        return "<table>" + "".join(f"<tr><td>{row}" for row in rows) + "</table>"

    def page(self) -> str:
        if self._chance(0.06):
            return self._table()
        if self._chance(0.05):
            return self._any(
                self._article,
                lambda: self._some(1, 3, self._paragraph),
                lambda: self._paragraph("span"),
            )
        body = (
            self._article() + self._some(0, 1, self._comments)
            if self._chance(0.93)
            else ""
        )
        for tag, css_class, build_sibling in (
            ("main", "content", self._sidebar),
            ("div", "has-sidebar", self._notice),
        ):
            body = (
                self._box(tag, self._random.choice([css_class, "page"]), body)
                if self._chance(0.4)
                else body
            )
            body = "".join(
                self._random.sample([body, self._some(0, 1, build_sibling)], 2)
            )
        header = "".join(
            self._some(0, 1, builder)
            for builder in (self._notice, self._masthead, self._menu)
        )
        page = (
            header
            + body
            + "".join(
                self._some(0, 1, builder)
                for builder in (self._form, self._footer, self._footer)
            )
        )
        return f"<form>{page}</form>" if self._chance(0.04) else page


def example_page(seed: int) -> tuple[str, str]:
    """Generate one synthetic page and return its HTML and main text."""
    builder = _SyntheticPage(seed)
    return builder.page(), "\n\n".join(builder.main)


def generate_synthetic_pages(spark: SparkSession, n_pages: int = 1000) -> DataFrame:
    """Return a deterministic DataFrame of labelled pages with ``html`` and ``main_text`` columns."""
    return create_local_df(
        spark, map(example_page, range(n_pages)), "html string, main_text string"
    )
