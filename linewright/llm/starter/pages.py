"""Synthetic web pages with ground-truth main text, varying in layout and markup quality."""

import re
from collections.abc import Callable, Iterator
from functools import cache

from linewright.llm.extraction import BlockLabeller
from linewright.llm.starter.prose import Prose

TRAINING_PAGES = 2400

# Maps each page section to its semantic HTML tags and commonly used class names.
PAGE_SECTIONS = {
    "layout": (
        "",
        "container wrapper page row col grid layout site main content-sidebar-wrap",
    ),
    "article": (
        "article article main",
        "article post entry story content main main main-content",
    ),
    "body": (
        "section",
        "article-body post-content entry-content story-text prose body",
    ),
    "title": ("header", "entry-header post-title article-header headline"),
    "menu": (
        "nav",
        "nav navbar navigation menu main-menu breadcrumbs crumbs pagination toc skip",
    ),
    "header": (
        "header",
        "header site-header masthead topbar top head banner brand logo hdr",
    ),
    "footer": (
        "footer",
        "footer site-footer foot bottom copyright legal contentinfo colophon ftr",
    ),
    "sidebar": (
        "aside",
        "sidebar side aside widget rail complementary secondary trending popular",
    ),
    "related": (
        "aside",
        "related related-posts recommended more-stories teaser read-next",
    ),
    "notice": (
        "dialog",
        "cookie cookie-banner consent notice alert dialog gdpr popup modal",
    ),
    "advert": (
        "",
        "ad ad ads advert advertisement ad-slot sponsor sponsored promo banner",
    ),
    "form": ("form", "newsletter subscribe signup search login form contact paywall"),
    "share": ("footer", "share social sharing tags tools toolbar disclaimer"),
    "byline": ("address", "byline meta post-meta author-bio dateline"),
    "comments": (
        "",
        "comments comments comment-list discussion responses replies thread feedback",
    ),
    "comment": ("article", "comment comment comment-body reply response user-comment"),
}
# Stock phrases for each type of boilerplate.
PHRASES = {
    "menu": "Home|News|About us|Contact|Sign in|Next page|Previous|Skip to content|Blog|Archive",
    "footer": "All rights reserved.|Copyright 2021|Privacy policy|Terms of use|Powered by|Imprint",
    "related": "Related articles|Read more|Most popular|You may also like|Recent posts|See also",
    "notice": "We use cookies to improve your experience.|By using this site you accept cookies.|"
    "Please enable JavaScript.|Subscribe to continue reading.|Accept all|Manage your consent",
    "advert": "Advertisement|Sponsored|Buy now and save|Click here|Limited offer|Free shipping",
    "form": "Subscribe to our newsletter|Your email|Search|Sign up|Leave a reply|Name|Password",
    "share": "Share this article|Follow us|Print|Email|Tags:|Like|Share on",
    "byline": "Posted by|Published on|Updated|min read|Written by",
    "comments": "Comments|3 comments|Reader comments|Join the discussion|Responses",
    "comment": "says:|wrote:|Reply|2 days ago|Report",
}

_SINGLE_ELEMENT = re.compile(r"<(p|ul|ol)>((?:(?!<\1>).)*)</\1>")


@cache
def starter_labeller() -> BlockLabeller:
    """Return a block labeller trained on synthetic pages, cached per process."""
    return BlockLabeller.from_examples(generate_labelled_pages(TRAINING_PAGES))


def generate_labelled_pages(count: int, seed: int = 1) -> Iterator[tuple[str, str]]:
    """Yield `(html, main_text)` training examples."""
    prose = Prose(seed)
    for _ in range(count):
        page = _PageGenerator(prose)
        yield page.write(), "\n".join(page.main_lines)


class _PageGenerator:
    """Generates one page with randomized rates of semantic tags, class names and stock phrases."""

    def __init__(self, prose: Prose) -> None:
        self.prose = prose
        self.main_lines: list[str] = []
        self._semantic, self._named = prose.choice(
            [(1, 0), (1, 0), (1, 0.5), (0.6, 0.8), (0, 1), (0, 1), (0, 0.6), (0, 0)]
        )
        self._stock = prose.choice([0, 0.4, 0.9])
        self._paragraph = prose.choice(
            ["<p>{}</p>"] * 12
            + ["<p>{}", "<div>{}</div>", "{}<br>", "<div><p>{}</p></div>"]
            + [
                "<section><p>{}</p></section>",
                "<section><div><p>{}</p></div></section>",
            ]
        )

    def write(self) -> str:
        top = self._some(
            self._header, self._menu, self._notice, self._advert, share=0.6
        )
        after_article = self._some(
            self._comments, self._related, self._advert, self._form, share=0.25
        )
        main_column = self._nested(
            self._some(self._menu, share=0.1) + self._article() + after_article
        )
        columns = [main_column, self._some(self._sidebar, share=0.4)]
        self.prose.shuffle(columns)
        bottom = self._some(self._footer, share=0.9) + self._some(
            self._notice, share=0.2
        )
        body = self._nested(top + self._nested("".join(columns)) + bottom)
        if self.prose.chance(0.06):
            cells = "".join(f"<td>{column}</td>" for column in columns)
            body = f"<table><tr><td>{top}<tr>{cells}<tr><td>{bottom}</table>"
        elif self.prose.chance(0.02):
            body = f"<form>{body}</form>"
        elif self.prose.chance(0.04):
            self.main_lines.clear()
            body = self._some(
                self._menu, self._sidebar, self._form, self._footer, share=0.5
            )
        elif self.prose.chance(0.06):
            self.main_lines.clear()
            body = self._article() if self.prose.chance(0.5) else self._passages()
        return f"<html><body>{body}</body></html>" if self.prose.chance(0.9) else body

    def _article(self) -> str:
        title = ""
        if self.prose.chance(0.85):
            title = self._main(
                self.prose.choice(["<h1>{}</h1>"] * 3 + ["<h2>{}</h2>"]), short=True
            )
            title = self._part("title", title) if self.prose.chance(0.2) else title
        byline = self._some(self._byline, share=0.2 * self._named)
        body = self._passages()
        body = self._part("body", body) if self.prose.chance(0.3) else body
        extra_builders = (
            self._share,
            self._comments,
            self._related,
            self._form,
            self._footer,
        )
        extras = self._some(
            *extra_builders, share=0.04 + 0.1 * max(self._named, self._semantic)
        )
        return self._part("article", title + byline + body + extras)

    def _passages(self) -> str:
        prose, passages = self.prose, []
        for _ in range(prose.choice([1, 1, 2, 3, 4, 6, 8, 12, 20, 40])):
            passages.append(self._main(self._paragraph, short=prose.chance(0.2)))
            if prose.chance(0.18):
                passages.append(self._structure())
            if prose.chance(0.08 * max(self._named, self._semantic)):
                builders = [
                    self._advert,
                    self._advert,
                    self._notice,
                    self._sidebar,
                    self._form,
                ]
                passages.append(prose.choice(builders)())
        return "".join(passages)

    def _structure(self) -> str:
        """Generate an article element such as a subheading, list, table or blockquote."""
        outer, inner, max_items = self.prose.choice(
            [
                ("{}", "<h2>{}</h2>", 1),
                ("{}", "<h3>{}</h3>", 1),
                ("{}", "<h4>{}</h4>", 1),
                ("<ul>{}</ul>", "<li>{}</li>", 6),
                ("<ol>{}</ol>", "<li>{}", 6),
                ("<dl>{}</dl>", "<dt>{}<dd>{}", 3),
                ("<table><tbody>{}</table>", "<tr><th>{}<td>{}<td>{}", 3),
                (
                    "<blockquote>{}</blockquote>",
                    self.prose.choice(["<p>{}</p>", "{}"]),
                    1,
                ),
                ("<pre>{}</pre>", self.prose.choice(["<code>{}</code>", "{}"]), 1),
                ("<figure><img>{}</figure>", "<figcaption>{}</figcaption>", 1),
                ("<section>{}</section>", "<h2>{}</h2><p>{}</p><p>{}</p>", 1),
            ]
        )
        items = range(self.prose.randint(1, max_items))
        return outer.format(
            "".join(self._main(inner, self.prose.chance(0.6)) for _ in items)
        )

    def _main(self, template: str, short: bool) -> str:
        return template.format(
            *(self._main_line(short) for _ in range(template.count("{}")))
        )

    def _main_line(self, short: bool) -> str:
        prose = self.prose
        line = (
            prose.words(1, 9) + prose.choice(["", "."])
            if short
            else prose.sentences(1, 6)
        )
        self.main_lines.append(line)
        tag = prose.choice(["b", "i", "em", "strong", "span", "code"])
        head, space, tail = line.partition(" ")
        if prose.chance(0.1):
            return f"<{tag}>{line}</{tag}>"
        return f'<a href="/">{head}</a> {tail}' if space and prose.chance(0.2) else line

    def _menu(self) -> str:
        return self._part("menu", self._links("menu", 2))

    def _header(self) -> str:
        tag = self.prose.choice(["h1", "h2", "div", "p", "span"])
        site_name = self.prose.choice(["{}", '<a href="/">{}</a>']).format(
            self.prose.words(1, 4)
        )
        tagline = self._line("header") if self.prose.chance(0.4) else ""
        extras = self._some(self._menu, self._form, share=0.3)
        return self._part("header", f"<{tag}>{site_name}</{tag}>{tagline}{extras}")

    def _footer(self) -> str:
        links = self._links("footer", 3) if self.prose.chance(0.4) else ""
        return self._part(
            "footer", links + self._line("footer", self.prose.choice(["© ", ""]))
        )

    def _sidebar(self) -> str:
        widgets = self._some(
            self._related, self._advert, self._form, self._menu, share=0.35
        )
        heading = (
            f"<h3>{self._phrase('related', 3)}</h3>" if self.prose.chance(0.5) else ""
        )
        blurbs = (
            f"<p>{self.prose.sentences(1, 4)}</p>"
            for _ in range(self.prose.randint(0, 2))
        )
        return self._part("sidebar", heading + "".join(blurbs) + widgets)

    def _related(self) -> str:
        heading = "<h{0}>{1}</h{0}>".format(
            self.prose.randint(2, 4), self._phrase("related", 3)
        )
        teaser = self._line("related") if self.prose.chance(0.3) else ""
        return self._part("related", heading + self._links("related", 9) + teaser)

    def _notice(self) -> str:
        links = self._links("notice", 2) if self.prose.chance(0.3) else ""
        return self._part("notice", self._line("notice") + links)

    def _advert(self) -> str:
        line = self._line("advert")
        return self._part(
            "advert", f'<a href="/">{line}</a>' if self.prose.chance(0.3) else line
        )

    def _form(self) -> str:
        fields = f"{self._line('form')}<label>{self._phrase('form', 2)}</label><input>"
        return self._part(
            "form", f"<form>{fields}</form>" if self.prose.chance(0.7) else fields
        )

    def _share(self) -> str:
        return self._part("share", self._links("share", 2))

    def _byline(self) -> str:
        return self._part(
            "byline", f"{self._phrase('byline', 2)} {self.prose.words(1, 3)}"
        )

    def _comments(self) -> str:
        prose = self.prose
        heading = "<h{0}>{1}</h{0}>".format(
            prose.randint(2, 4), self._phrase("comments", 2)
        )
        layout = prose.choice(
            [
                "<p>{2}</p>",
                "{2}",
                "<b>{0}</b> {1}<p>{2}</p>",
                '<a href="/">{0}</a><p>{2}</p>',
            ]
            + ['<h4>{0}</h4><p>{2}<p><a href="#">{1}', "<span>{0}</span> {2}"]
        )
        entries = [
            layout.format(
                prose.words(1, 2), self._phrase("comment", 1), prose.sentences(1, 5)
            )
            for _ in range(prose.randint(1, 7))
        ]
        is_list = prose.chance(0.2)
        if prose.chance(0.6) or not (is_list or layout == "<p>{2}</p>"):
            entries = [self._part("comment", entry) for entry in entries]
        if is_list:
            entries = ["<ol>", *(f"<li>{entry}</li>" for entry in entries), "</ol>"]
        return self._part("comments", heading * prose.chance(0.7) + "".join(entries))

    def _links(self, section: str, max_words: int) -> str:
        outer, inner = self.prose.choice(
            [("<ul>{}</ul>", "<li>{}</li>")] * 3
            + [("<p>{}</p>", "{} | "), ("{}", "<div>{}</div>")]
        )
        labels = [
            self._phrase(section, max_words) for _ in range(self.prose.randint(1, 6))
        ]
        return outer.format(
            "".join(inner.format(f'<a href="/">{label}</a>') for label in labels)
        )

    def _line(self, section: str, prefix: str = "") -> str:
        text = f"{prefix}{self._phrase(section, 6)} {self.prose.sentences(0, 2)}"
        return self.prose.choice(
            ["{}", "<p>{}</p>", "<div><span>{}</span></div>"]
        ).format(text)

    def _phrase(self, section: str, max_words: int) -> str:
        if section in PHRASES and self.prose.chance(self._stock):
            return self.prose.choice(PHRASES[section].split("|"))
        return self.prose.words(1, max_words)

    def _part(self, section: str, content: str) -> str:
        prose = self.prose
        tags, class_names = (options.split() for options in PAGE_SECTIONS[section])
        # Pages with semantic markup use class names for sections that have no semantic tag.
        has_class = prose.chance(
            self._named if tags else max(self._named, self._semantic)
        )
        if tags and prose.chance(self._semantic):
            tag = prose.choice(tags)
        elif (
            has_class
            and (match := _SINGLE_ELEMENT.fullmatch(content))
            and prose.chance(0.6)
        ):
            tag, content = match.groups()
        elif has_class and "<" not in content and prose.chance(0.3):
            tag = "p"
        else:
            tag = prose.choice(["div"] * 12 + ["section"] * 2 + ["td"])
        classes = [prose.choice(class_names)] if has_class else []
        if (
            has_class
            and classes[0].isalpha()
            and len(classes[0]) >= 6
            and prose.chance(0.3)
        ):
            classes[0] += prose.name()
        classes += [
            prose.choice(["box", "block", "item", "clearfix", "left"])
        ] * prose.chance(0.2)
        element = f'<{tag} class="{" ".join(classes)}">{content}</{tag}>'
        return f"<table><tr>{element}</tr></table>" if tag == "td" else element

    def _nested(self, content: str) -> str:
        while self.prose.chance(0.3):
            content = self._part("layout", content)
        return (
            f"<main>{content}</main>"
            if self.prose.chance(0.12 * self._semantic)
            else content
        )

    def _some(self, *builders: Callable[[], str], share: float) -> str:
        selected = [builder for builder in builders if self.prose.chance(share)]
        return "".join(
            builder() for builder in self.prose.sample(selected, len(selected))
        )
