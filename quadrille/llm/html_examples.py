"""Generate synthetic labelled pages for the default block classifier from common layouts and placeholder text."""

import random

from pyspark.sql import DataFrame, SparkSession

from quadrille.llm.frames import literal_table

# Maps each page section to its semantic tag and the CSS class it would have in a div-only layout.
_PAGE_SECTIONS = {
    "header": ("header", "masthead"),
    "menu": ("nav", "menu"),
    "sidebar": ("aside", "sidebar"),
    "footer": ("footer", "footer"),
    "form": ("form", "newsletter"),
    "advert": ("div", "ad"),
    "notice": ("div", "cookie-notice"),
    "related": ("div", "related"),
    "comments": ("section", "comments"),
    "story": ("article", "story"),
}
# Sections are identified by tag ("semantic"), by class ("classes") or not at all ("anonymous").
# "flat" pages have no container around the main content, and "swapped" pages assign section classes at random.
_STYLES = ("semantic", "classes", "anonymous") * 3 + ("flat", "swapped")
_NOTICES = (
    "We use cookies",
    "All rights reserved",
    "Subscribe to our newsletter",
    "Advertisement",
    "Privacy policy",
)
# Topic-derived ids that appear on main content but resemble boilerplate names.
_TOPICS = (
    "category-social",
    "market-share",
    "side-effects",
    "a-history-of-cookies",
    "tag-navigation",
)


def generate_labelled_pages(
    spark: SparkSession, num_pages: int = 2_000, seed: int = 42
) -> DataFrame:
    """Generate a DataFrame of synthetic ``html`` pages and their main ``text``, with one line per block."""
    rng = random.Random(seed)
    pages = (
        _PageBuilder(rng, _STYLES[index % len(_STYLES)]).write()
        for index in range(num_pages)
    )
    return literal_table(spark, pages, "html string, text string")


class _PageBuilder:
    def __init__(self, rng: random.Random, style: str):
        self._chance = rng
        self._style = style
        self._main = []
        self._is_marked = style in ("semantic", "classes")
        self._longest = rng.choice([40, 40, 120, 3 if self._is_marked else 120])

    def write(self) -> tuple[str, str]:
        site_name = self._chance.choice(
            ["<div>{}</div>", "<h1>{}</h1>", "<a href=/>{}</a>"]
        ).format(self._words(1, 6))
        tagline = self._maybe(f"<p>{self._words(3, 12)}</p>")
        header = self._maybe(
            self._part(
                "header", site_name + tagline + self._part("menu", self._links())
            )
        )
        notice = self._part(
            "notice", f"<p>{self._notice()} <a href=/>{self._words(1, 2)}</a></p>"
        )
        blurb = self._chance.choice(["{}", "<p>{}</p>"]).format(
            self._words(3, 100 if self._is_marked else 30)
        )
        sidebar = self._part(
            "sidebar", self._maybe(self._label()) + blurb + self._maybe(self._links())
        )
        form = self._part(
            "form", f"<p>{self._notice()}</p><label>{self._words(1, 3)}</label><input>"
        )
        footer = self._maybe(
            self._part(
                "footer", f"<p>© {self._words(3, 20)}</p>{self._maybe(self._links())}"
            )
        )
        if self._chance.random() < 0.08:
            return (
                self._story()
                if self._chance.random() < 0.7
                else self._content("body", 9, 99)
            ), "\n".join(self._main)
        if self._style == "flat":
            return (
                f"<body>{self._maybe(notice)}{header}{self._story()}{self._maybe(form)}{footer}",
                "\n".join(self._main),
            )
        main_column = (
            self._maybe(self._advert())
            + self._story()
            + self._maybe(self._comments())
            + self._maybe(form)
        )
        columns = [
            self._chance.choice(["{}", "<div>{}</div>"]).format(main_column),
            self._maybe(sidebar),
        ]
        self._chance.shuffle(columns)
        wrapper = self._chance.choice(
            [""] * 6 + ["<form>", "<div class=content-sidebar-wrap>", "<div>"]
        )
        return (
            f"<body>{wrapper}{self._maybe(notice)}{header}{''.join(columns)}{footer}",
            "\n".join(self._main),
        )

    def _story(self) -> str:
        paragraph_tag = self._chance.choice(["p", "p", "p", "div"])
        # Without descriptive markup or a title, the main content would be indistinguishable from a long comment.
        heading_tag = (
            "h1"
            if self._style in ("anonymous", "swapped")
            else self._chance.choice(["h1"] * 4 + ["h2", ""])
        )
        title = (
            self._content(heading_tag, 1, min(26, self._longest)) if heading_tag else ""
        )
        if self._is_marked and self._chance.random() < 0.2:
            title = self._part(
                "header",
                title
                + self._chance.choice(["{}", "<p>{}</p>"]).format(self._words(2, 6)),
            )
        parts = [
            self._content(paragraph_tag, 1 if self._is_marked else 25, self._longest)
        ]
        parts += (
            self._passage(paragraph_tag)
            for _ in range(self._chance.randint(0 if self._is_marked else 2, 9))
        )
        body = self._chance.choice(
            ["{}", "{}", f"<div{self._topic()}>{{}}</div>"]
        ).format("".join(parts))
        return self._part(
            "story",
            title + body + self._maybe(self._comments(), 0.2 if self._is_marked else 0),
        )

    def _passage(self, paragraph_tag: str) -> str:
        heading_tag = self._chance.choice(["h2", "h2", "h3"])
        match self._chance.randrange(16):
            case 0:
                return self._content(heading_tag, 1, 16) + self._content(
                    paragraph_tag, 5, self._longest
                )
            case 1:
                return (
                    f"<ul>{self._content('li', 1, 12)}{self._content('li', 1, 40)}</ul>"
                )
            case 2 if self._style != "flat":
                intro = self._content(heading_tag, 1, 6) + self._content(
                    paragraph_tag, 1, self._longest
                )
                intro += self._passage(paragraph_tag)
                return f"<section{self._topic()}>{intro}{self._passage(paragraph_tag)}</section>"
            case 3 if self._is_marked or paragraph_tag == "p":
                return self._advert()
            case 4:
                return self._part(
                    "related", self._maybe(self._label()) + self._links(50)
                )
            case 5 | 6:
                return self._content(paragraph_tag, 1, 8)
            case 7:
                return self._content(self._chance.choice(["div", "blockquote"]), 28, 40)
            case 8 if paragraph_tag == "p":
                return self._content("p", 9, self._longest) + self._content(
                    "p", 2, 30, is_link=True
                )
            case 9 if self._is_marked:
                return self._part("sidebar", self._words(2, 40))
            case _:
                return self._content(paragraph_tag, 9, self._longest)

    def _comments(self) -> str:
        author_template = self._chance.choice(
            ["<div><a href=/>{}</a> {}</div>", "<b>{} {}</b>", *[""] * self._is_marked]
        )
        tag = (
            self._chance.choice(["div", "article"])
            if self._style == "semantic"
            else "div"
        )
        comments = "".join(
            f"<{tag}>{author_template.format(self._words(1, 2), self._words(0, 3))}<p>{self._words(3, 100)}</p></{tag}>"
            for _ in range(self._chance.randint(1, 4))
        )
        return self._part("comments", self._maybe(self._label(), 0.7) + comments)

    def _content(
        self, tag: str, min_words: int, max_words: int, is_link: bool = False
    ) -> str:
        words = self._words(min(min_words, max_words), max_words).split()
        if self._chance.random() < 0.1 and (
            len(words) > 40 or (tag in ("p", "h1") and self._is_marked)
        ):
            words += self._chance.choice(_NOTICES).split()
        self._main.append(" ".join(words))
        num_linked = (
            self._chance.randint(0, min(12, len(words) * 3 // 5))
            if self._chance.random() < 0.3
            else 0
        )
        num_linked = len(words) if is_link else num_linked
        return f"<{tag}{self._topic(0.05)}><a>{' '.join(words[:num_linked])}</a> {' '.join(words[num_linked:])}</{tag}>"

    def _part(self, section: str, inner_html: str) -> str:
        if self._style == "flat" and section == "story":
            return inner_html
        tag, css_class = _PAGE_SECTIONS[
            (
                self._chance.choice(list(_PAGE_SECTIONS))
                if self._style == "swapped"
                else section
            )
        ]
        tag = tag if self._style == "semantic" else "div"
        css_class = (
            "x"
            if self._style in ("anonymous", "flat")
            else css_class + self._maybe("-acme", 0.2)
        )
        return f'<{tag} class="{css_class}"{self._topic() if section == "story" else ""}>{inner_html}</{tag}>'

    def _topic(self, probability: float = 0.25) -> str:
        return self._maybe(f' id="{self._chance.choice(_TOPICS)}"', probability)

    def _label(self) -> str:
        return "<{0}>{1}</{0}>".format(
            self._chance.choice(["h2", "h3", "h3", "h4"]), self._words(1, 3)
        )

    def _advert(self) -> str:
        return self._part("advert", self._words(2, 25))

    def _notice(self) -> str:
        return f"{self._chance.choice(_NOTICES)} {self._words(1, 25)}"

    def _links(self, max_words: int = 5) -> str:
        items = "".join(
            f"<li><a href=/>{self._words(1, max_words)}</a>"
            for _ in range(self._chance.randint(1, 5))
        )
        return f"<ul>{items}</ul>"

    def _maybe(self, html: str, probability: float = 0.5) -> str:
        return html if self._chance.random() < probability else ""

    def _words(self, min_words: int, max_words: int) -> str:
        """Generate placeholder text. Only the word count matters; a random first word distinguishes a page's blocks."""
        count = self._chance.randint(min_words, max_words)
        return self._chance.randbytes(3).hex() + " w" * (count - 1) if count else ""
