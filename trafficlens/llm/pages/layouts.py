"""Generate labelled training pages by rendering known text into random HTML layouts.

Crawl data is rarely labelled, and training on pages with explicit article markup mostly teaches a
model to detect that markup. These layouts render the same text with semantic tags, descriptive class
names and meaningless ones, so the model must also learn from block order and structure.
"""

import random
import string
from collections.abc import Callable, Sequence
from html import escape

from trafficlens.llm.pages.roles import ARTICLE_WORDS, LAYOUT_WORDS, ROLE_WORDS

# Common boilerplate phrases by role.
PHRASES = {
    "menu": "Home|News|About us|Contact|Shop|Blog|Log in|Next page|Skip to content",
    "header": "The daily paper|News that matters|Welcome to our site",
    "footer": "© 2024 All rights reserved.|Privacy policy|Terms of use|Imprint|Back to top",
    "sidebar": "Related articles|Most read|You may also like|Archive|About the author",
    "notice": "We use cookies to improve your experience. By continuing you accept them.|Accept all",
    "advert": "Advertisement|Sponsored|Buy now and save 20%!|Try it free today.",
    "form": "Subscribe to our newsletter|Your email address|Search|Sign up|Leave a reply",
    "comments": "Comments|3 responses|Reply|Anonymous wrote:|2 days ago|Great article, thanks!",
    "extras": "Share this|Print|Posted on 3 May by staff|Tags:|5 min read",
}
SEMANTIC_TAGS = {
    "menu": ["nav"],
    "header": ["header"],
    "footer": ["footer"],
    "sidebar": ["aside"],
    "form": ["form"],
    "extras": ["footer", "aside", "nav"],
}

# Pairs of (semantic tag probability, descriptive class name probability), sampled once per page.
MARKUP_STYLES = [(1, 1), (1, 1), (0.6, 0.9), (0, 1), (0, 1), (1, 0), (0, 0.6), (0, 0)]

# Common alternatives to plain <p> markup.
PARAGRAPHS = [
    "<div>{}</div>",
    "<div><p>{}</p></div>",
    "<div class=widget><p>{}</p></div>",
    "<table><tr><td>{}</table>",
    "{}<br>",
    "{}<br><br>",
]
COMMENT_LISTS = [
    ("dl", "<dt>{}<dd>{}"),
    ("dl", "<dt>{}<dd><p>{}"),
    ("table", "<tr><td>{}<td>{}"),
]
INTERRUPTIONS = ["advert", "advert", "sidebar", "extras", "form", "notice"]
SIGNATURES = [
    "",
    "<b>{}</b>",
    "<p><a>{}</a></p>",
    "<div>{}</div>",
    "<h4>{}</h4>",
    "<cite>{}</cite>",
]


class SyntheticPageGenerator:
    """Generate HTML pages from plain-text paragraphs. Output is deterministic for a given seed."""

    def __init__(self, paragraphs: Sequence[str], seed: int = 0):
        self._paragraphs = paragraphs or [
            " ".join(phrases.split("|")) for phrases in PHRASES.values()
        ]
        self._random = random.Random(seed)
        self._semantic = self._named = self._stock = 0.0

    def page(self) -> str:
        """Generate a page whose main content is labelled with ``data-main``."""
        choice = self._random.choice
        self._semantic, self._named = choice(MARKUP_STYLES)
        self._stock = choice([0, 0.3, 0.8])
        title = self._words(2, 10)
        middle = self._some(0.15, "menu", "advert") + self._article(title)
        middle += self._some(
            0.25, "extras", "advert", "sidebar"
        ) + self._teasers() * self._chance(0.1)
        middle += (
            self._unnamed_thread()
            if self._chance(0.3)
            else self._some(0.45, "comments")
        )
        middle += self._some(0.25, "form")
        if self._chance(0.5):
            tag = "main" if self._chance(self._semantic) else "div"
            middle = self._element(tag, self._content_name(), middle)
        columns = [
            self._some(0.2, "sidebar", "menu"),
            middle,
            self._some(0.35, "sidebar", "advert"),
        ]
        top = self._some(0.2, "notice") + self._some(0.6, "header", "menu")
        top += self._some(0.2, "form", "advert")
        bottom = self._some(0.85, "footer") + self._some(0.15, "notice")
        body = top + self._wrapped("".join(columns)) + bottom
        if self._chance(0.12):
            main_cell = choice([f"<td>{middle}</td>", self._article(title, "td")])
            footer_cell = choice([bottom, self._copyright(), self._words(2, 12)])
            rows = (f"<td>{top}", f"<td>{columns[0]}{main_cell}", f"<td>{footer_cell}")
            body = f"<table><tr>{choice(['</tr><tr>', '</table><table><tr>']).join(rows)}</table>"
        if self._chance(0.12):
            body = choice([self._article, self._flat])(title)
        site = self._words(1, 2)
        head = f"<head><title>{choice([title, f'{title} | {site}', f'{site}: {title}'])}</title></head>"
        return (
            f"<html>{head * self._chance(0.7)}<body>{self._wrapped(body)}</body></html>"
        )

    def _flat(self, title: str) -> str:
        """Generate a page body without containers, with the menu, paragraphs and footer as siblings."""
        choice = self._random.choice
        menu = self._repeat(2, 6, lambda: f"<a>{self._words(1, 2)}</a> | ")
        menu = choice(["{}", "<p>{}</p>", "<center>{}</center>"]).format(menu)
        text = self._repeat(
            1, 8, lambda: self._element("p", "", self._prose(), label=1)
        )
        footer = choice(
            [
                "<address>{}</address>",
                "<small>{}</small>",
                "<div>{}</div>",
                "<center>{}</center>",
            ]
        )
        footer = choice([menu, ""]) + footer.format(self._copyright())
        return f"{menu}<hr>{self._element('h1', '', title, label=1)}{text}<hr>{footer}"

    def _article(self, title: str, tag: str | None = None) -> str:
        if self._named and self._chance(0.04):
            return ""
        choice = self._random.choice
        markup_prob = self._semantic or self._named
        text = self._story()
        level = choice(["h1"] * 5 + ["h2"])
        heading = f"<{level}>{title}</{level}>" * self._chance(0.85) + self._some(
            0.2 * self._named, "extras"
        )
        heading += f"<p>{self._prose()}</p>" * self._chance(0.15)
        if self._chance(0.25 * self._semantic):
            heading = f"<header>{heading}</header>"
        elif self._chance(0.15 * self._named):
            heading = self._element("div", f"{self._content_name()}-header", heading)
        text += self._some(
            0.12 * markup_prob, "extras", "footer", "sidebar"
        ) + self._some(0.1, "comments")
        if self._chance(0.06):
            text += self._element(
                choice(["h2", "h3"]), "", "Comments", label=0
            ) + self._unnamed_thread([""])
        if tag is None:
            tag = (
                "article"
                if self._chance(0.7 * self._semantic)
                else choice(["div", "div", "section", "body"])
            )
        name = self._content_name() * self._chance(0.7)
        if self._chance(0.08 * self._named):
            name += (
                f" {self._name(choice(['comments', 'extras', 'sidebar', 'advert']))}"
            )
        if self._chance(0.1):
            header = self._element(
                choice(["span", "div"]), self._neutral_name(), heading, label=1
            )
            return header + self._element(tag, name, text, label=1)
        parts = [heading + text, self._story()][
            : 1 + self._chance(0.06 * (self._named == 1))
        ]
        return self._furniture("advert").join(
            self._element(tag, name, part, label=1) for part in parts
        )

    def _story(self) -> str:
        """Generate an article body of paragraphs, other content and boilerplate, optionally in sections."""
        choice = self._random.choice
        paragraph_template = choice(["<p>{}</p>"] * 16 + PARAGRAPHS)
        parts = []
        for _ in range(choice([1, 1, 2, 3, 4, 5, 6, 8, 12, 20])):
            parts.append(paragraph_template.format(self._prose()))
            if self._chance(0.2):
                parts.append(self._insert())
            if self._chance(0.04):
                parts.append(paragraph_template.format(self._stock_phrase()))
            if self._chance(0.1 if self._named == 1 else 0.01):
                parts.append(self._furniture(choice(INTERRUPTIONS)))
        if self._chance(0.25):
            tag, name, size = (
                choice(["section", "div"]),
                self._neutral_name(),
                choice([1, 1, 2, 3, 4]),
            )
            subheading = choice(["", "<h2>{}</h2>", "<h2>{}</h2>", "<h3>{}</h3>"])
            if self._chance(0.1):
                tag, subheading = "details", "<summary>{}</summary>"
            sections = (
                "".join(parts[i : i + size]) for i in range(0, len(parts), size)
            )
            parts = [
                self._element(tag, name, subheading.format(self._words(1, 7)) + body)
                for body in sections
            ]
        text = "".join(parts)
        return (
            self._element("div", self._content_name(), text)
            if self._chance(0.3)
            else text
        )

    def _unnamed_thread(
        self, heading_templates: Sequence[str] = ("", "<h2>{}</h2>", "<h3>{}</h3>")
    ) -> str:
        """Generate a comment thread with neutral class names, recognizable by its author/body structure."""
        choice = self._random.choice
        byline, name = choice(SIGNATURES[1:]), self._neutral_name()
        tag = choice(["div", "div", "div", "li", "blockquote", "article"])
        template = choice(
            ["{0}<p>{1}</p>"] * 3 + ["{0}<div>{1}</div>", "<p>{1}</p>{0}"]
        )
        if self._chance(0.25):
            byline, tag = choice(["<b>{}</b>", "<a>{}</a>", "{}"]), choice(
                ["p", "p", "li", "div"]
            )
            template = choice(["{0} wrote: {1}", "{0} says: {1}", "{0}: {1}"])
        template = self._element(tag, name, template)
        outer_tag = choice(["div", "section"])
        if self._chance(0.25):
            byline, (outer_tag, template) = choice(
                ["{}", "<b>{}</b>", "<a>{}</a> said"]
            ), choice(COMMENT_LISTS)

        def make_comment() -> str:
            return template.format(byline.format(self._words(1, 3)), self._prose())

        heading_text = choice([self._words(1, 2), "Comments", "3 responses"])
        thread = choice(heading_templates).format(heading_text) + self._repeat(
            1, 7, make_comment
        )
        return self._element(outer_tag, self._neutral_name(), thread, label=0)

    def _teasers(self) -> str:
        """Generate teasers for other articles, each with a linked heading and an excerpt."""
        tag = self._random.choice(["article", "div", "li"])

        def make_teaser() -> str:
            return f"<{tag}><h3><a>{self._words(3, 9)}</a></h3><p>{self._words(8, 35)}</p></{tag}>"

        heading = f"<h2>{self._words(1, 3)}</h2>" * self._chance(0.6)
        outer_tag = self._random.choice(["div", "section"])
        return self._element(
            outer_tag,
            self._neutral_name(),
            heading + self._repeat(1, 6, make_teaser),
            label=0,
        )

    def _insert(self) -> str:
        """Generate an additional content block, such as a subheading, list, quote or table."""
        cells = self._repeat(2, 3, lambda: f"<td>{self._words(1, 3)}</td>")
        items = self._repeat(2, 5, lambda: f"<li>{self._words(1, 14)}</li>")
        level = self._random.choice("2234")
        return self._random.choice(
            [
                f"<h{level}>{self._words(1, 7)}</h{level}>",
                f"<h{level}>{self._words(1, 7)}</h{level}>",
                f"<ul>{items}</ul>",
                f"<ol>{items}</ol>",
                f"<blockquote>{self._prose()}</blockquote>",
                f"<blockquote><p>{self._prose()}</p></blockquote>",
                f"<pre><code>{self._words(3, 20)}</code></pre>",
                f"<table><tr>{cells.replace('td>', 'th>')}</tr><tbody><tr>{cells}</tr></tbody></table>",
                f"<figure><figcaption>{self._words(3, 12)}</figcaption></figure>",
                f"<dl><dt>{self._words(1, 3)}</dt><dd>{self._words(3, 15)}</dd></dl>",
                f"<p>{self._words(1, 4)}</p>",
            ]
        )

    def _furniture(self, role: str) -> str:
        choice = self._random.choice

        def make_text(low: int, high: int) -> str:
            return (
                choice(PHRASES[role].split("|"))
                if self._chance(self._stock)
                else self._words(low, high)
            )

        def make_links(max_words: int) -> str:
            item, wrapper = choice(
                [("<li>{}</li>", "<ul>{}</ul>")] * 2
                + [("{} | ", "{}"), ("<p>{}</p>", "{}")]
            )
            return wrapper.format(
                self._repeat(
                    2, 6, lambda: item.format(f"<a>{make_text(1, max_words)}</a>")
                )
            )

        def make_paragraph() -> str:
            template = choice(["<p>{}</p>", "<p>{}</p>", "<div>{}</div>", "{}"])
            return template.format(choice([make_text(3, 25), self._prose()]))

        def make_widget() -> str:
            contents = choice(
                [
                    make_links(9),
                    make_links(4),
                    make_paragraph(),
                    f"<p>{self._prose()}</p>",
                ]
            )
            wrapped = self._element(choice(["div", "section"]), "widget", contents)
            return wrapped if self._chance(0.5 * self._named) else contents

        def make_comment() -> str:
            byline = byline_template.format(make_text(1, 4))
            text = byline + self._repeat(1, 2, lambda: f"<p>{self._prose()}</p>")
            return text if is_flat else self._element(comment_tag, comment_class, text)

        level = choice("234")
        heading = f"<h{level}>{make_text(1, 3)}</h{level}>" * self._chance(0.6)
        byline_template = choice(SIGNATURES)
        comment_tag = choice(["div", "div", "li", "article"])
        comment_class = self._name(role) * self._chance(0.7)
        is_flat = self._named == 1 and self._chance(0.25)
        contents = {
            "menu": lambda: make_links(2),
            "header": lambda: choice(
                ["<h1>{}</h1>", "<a>{}</a>", "<div>{}</div>"]
            ).format(make_text(1, 4))
            + choice(["", make_links(2), make_paragraph()]),
            "footer": lambda: choice(["", make_links(3)])
            + choice([make_paragraph(), f"<p>{self._copyright()}</p>"]),
            "sidebar": lambda: heading + self._repeat(1, 3, make_widget),
            "notice": lambda: make_paragraph()
            + choice(
                ["", f"<button>{make_text(1, 2)}</button>", f"<a>{make_text(1, 2)}</a>"]
            ),
            "advert": lambda: choice(
                [
                    make_paragraph(),
                    f"<a>{make_text(3, 12)}</a>",
                    make_paragraph() + f"<a>{make_text(1, 3)}</a>",
                ]
            ),
            "form": lambda: choice([heading, make_paragraph()])
            + f"<label>{make_text(1, 6)}</label><button>{make_text(1, 2)}</button>",
            "comments": lambda: heading
            + self._repeat(1, choice([3, 3, 6, 25]), make_comment),
            "extras": lambda: choice([make_links(2), make_text(2, 6)]),
        }[role]()
        if role in SEMANTIC_TAGS and self._chance(max(self._semantic, role == "form")):
            tag = choice(SEMANTIC_TAGS[role])
            return self._element(
                tag, self._name(role) * self._chance(0.3), contents, label=0
            )
        name = self._name(role)
        if (
            self._named == 1
            and role in ("advert", "notice", "extras")
            and self._chance(0.3)
        ):
            return f"<br>{self._element(choice(['p', 'p', 'span', 'ins']), name, make_text(3, 80), label=0)}<br>"
        return self._element(
            choice(["div", "div", "div", "section"]),
            name,
            self._wrapped(contents),
            label=0,
        )

    def _prose(self) -> str:
        words = escape(self._random.choice(self._paragraphs)).split()
        if self._chance(0.15):
            words.insert(self._random.randrange(len(words)), self._stock_phrase())
        if self._chance(0.3):
            tag = self._random.choice(["a", "a", "b", "em", "span"])
            start = self._random.randrange(len(words))
            end = start + self._random.randint(1, 8)
            words[start:end] = [f"<{tag}>{' '.join(words[start:end])}</{tag}>"]
        return self._random.choice(
            ["{}"] * 14 + ["<b>{}</b>", "<span>{}</span>"]
        ).format(" ".join(words))

    def _copyright(self) -> str:
        return f"{self._random.choice(['©', 'Copyright'])} {self._words(2, 12)}"

    def _stock_phrase(self) -> str:
        """Sample a boilerplate phrase to insert into article text.

        Articles can mention cookies or comments too, so the model must not rely on keywords alone.
        """
        return self._random.choice("|".join(PHRASES.values()).split("|"))

    def _words(self, min_words: int, max_words: int) -> str:
        words = self._random.choice(self._paragraphs).split()
        return escape(" ".join(words[: self._random.randint(min_words, max_words)]))

    def _name(self, role: str) -> str:
        if not self._chance(self._named):
            return self._neutral_name()
        name = self._random.choice(ROLE_WORDS[role].split())
        suffix = self._random.choice(
            [self._neutral_name()] * 3 + [self._random.choice(ARTICLE_WORDS.split())]
        )
        return f"{name}-{suffix}" if self._chance(0.4) else name

    def _content_name(self) -> str:
        is_descriptive = self._chance(0.8 * self._named)
        return (
            self._random.choice(ARTICLE_WORDS.split())
            if is_descriptive
            else self._neutral_name()
        )

    def _neutral_name(self) -> str:
        random_name = "".join(self._random.choices(string.ascii_lowercase, k=3))
        return self._random.choice(
            ["", random_name, random_name, self._random.choice(LAYOUT_WORDS.split())]
        )

    def _wrapped(self, html: str) -> str:
        """Add random wrapper divs. Article wrappers may get misleading classes such as ``has-sidebar``."""
        while self._chance(0.3):
            is_misleading = 'data-main="1"' in html and self._chance(0.2 * self._named)
            role = self._random.choice(
                ["sidebar", "sidebar", "menu", "advert", "comments", "header"]
            )
            name = f"has-{self._name(role)}" if is_misleading else self._neutral_name()
            html = self._element("div", name, html)
        return html

    def _some(self, probability: float, *roles: str) -> str:
        return "".join(
            self._furniture(role) for role in roles if self._chance(probability)
        )

    def _repeat(
        self, min_count: int, max_count: int, make_html: Callable[[], str]
    ) -> str:
        return "".join(
            make_html() for _ in range(self._random.randint(min_count, max_count))
        )

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    @staticmethod
    def _element(tag: str, class_name: str, html: str, label: int | None = None) -> str:
        label_attr = "" if label is None else f' data-main="{label}"'
        return f'<{tag} class="{class_name}"{label_attr}>{html}</{tag}>'
