"""Generate labelled synthetic pages in common web layouts, filled with random words.

A crawl's labelled pages may all share a few templates. Adding these pages to the training set covers other layouts:
semantic tags, named `div`s, bare `div`s and table cells, with inline adverts, unnamed teasers next to the article and
comments longer than the article. Labels are known by construction, and some class names and ids mislead on purpose.
"""

from random import Random

from scenebook.llm.html_hints import CONTENT_ROLE, ROLE_WORDS, SUBJECT_WORDS

SEMANTIC_TAGS = {
    "menu": "nav",
    "sidebar": "aside",
    "form": "form",
    "footer": "footer",
    "header": "header",
}
STYLES = ("semantic", "named", "bare")
BOILERPLATE_ROLES = [role for role in ROLE_WORDS if role != CONTENT_ROLE]


class _SyntheticPage:
    def __init__(self, seed: int):
        self._random = Random(seed)
        self._style = STYLES[seed % len(STYLES)]
        self._bare_box = self._random.choice(
            ["<div>{}</div>"] * 3 + ["<table><tr><td>{}</td></tr></table>"]
        )
        self._paragraph = self._random.choice(["p"] * 5 + ["div"])
        self.main_lines: list[str] = []

    def _words(self, min_count: int, max_count: int) -> str:
        lengths = self._random.choices(
            range(2, 10), k=self._random.randint(min_count, max_count)
        )
        return " ".join(
            "".join(self._random.choices("aeioulnrst", k=length)) for length in lengths
        ).capitalize()

    def _prose(self) -> str:
        return (
            self._words(*self._random.choice([(1, 6), (6, 30), (20, 70), (30, 140)]))
            + "."
        )

    def _some(self, min_count: int, max_count: int) -> range:
        return range(self._random.randint(min_count, max_count))

    def _box(self, role: str, inner_html: str) -> str:
        if self._style == "bare":
            return self._bare_box.format(inner_html)
        if self._style == "semantic" and role == CONTENT_ROLE:
            return self._random.choice(
                ["<article>{}</article>", "<main>{}</main>"]
            ).format(inner_html)
        if self._style == "semantic" and role in SEMANTIC_TAGS:
            return f"<{SEMANTIC_TAGS[role]}>{inner_html}</{SEMANTIC_TAGS[role]}>"
        tag = self._random.choice(["div", "div", "section"])
        name = self._name(role, "<li><a " in inner_html)
        attribute = (
            "class"
            if tag == "section" and name in SUBJECT_WORDS
            else self._random.choice(["class", "id"])
        )
        return f'<{tag} {attribute}="{name}">{inner_html}</{tag}>'

    def _chance(self, chance: float) -> bool:
        return self._random.random() < chance

    def _name(self, role: str, has_links: bool = False) -> str:
        """Return a class name or id for `role`. Topic-like compounds mark prose as content, so only links get them."""
        word = self._random.choice(ROLE_WORDS[role].split())
        is_compound = self._chance(0.2) and (has_links or word not in SUBJECT_WORDS)
        return f"{word}-{self._words(1, 1).lower()}" if is_compound else word

    def _misnamed(self, tag: str, inner_html: str) -> str:
        """Wrap content in an element that has both a content class and a boilerplate class."""
        return f'<{tag} class="{self._name(CONTENT_ROLE)} {self._name(self._random.choice(BOILERPLATE_ROLES))}">{inner_html}</{tag}>'

    def _subject(self) -> str:
        """Return an id or class attribute that names a passage's topic but contains a boilerplate keyword."""
        word = self._random.choice(sorted(SUBJECT_WORDS))
        return f' {self._random.choice(["id", "id", "class"])}="{word}-{self._words(1, 1).lower()}"'

    def _clutter(self, role: str) -> str:
        links = [f'<a href="/">{self._words(1, 5)}</a>' for _ in self._some(2, 7)]
        short_variants = [
            f"<ul><li>{'<li>'.join(links)}</ul>",
            " | ".join(links),
            f"<h3>{self._words(1, 3)}</h3><ul><li>{'<li>'.join(links)}</ul>",
            self._words(1, 8),
            f"<p>© {self._words(2, 9)}. All rights reserved.</p>",
        ]
        posts = "".join(f"<p>{self._prose()}</p>" for _ in self._some(1, 6))
        prose_variants = [
            self._prose(),
            posts,
            f"<h2>{self._words(1, 4)}</h2>{posts}",
            f"<h1>{self._words(1, 4)}</h1>",
        ]
        if role in ("comments", "sidebar"):
            prose_variants.append(
                f"<article><h4>{self._words(1, 3)}</h4>{posts}</article>"
            )
        return self._box(
            role,
            self._random.choice(
                short_variants
                if self._style == "bare"
                else short_variants + prose_variants
            ),
        )

    def _perhaps(self, *roles: str, chance: float = 0.5) -> str:
        return "".join(self._clutter(role) for role in roles if self._chance(chance))

    def _main(self, tag: str, text: str, attribute: str = "") -> str:
        self.main_lines.append(text)
        if self._chance(0.15):
            words = text.split()
            n_link_words = self._random.randint(
                1, len(words) if self._style != "bare" else -(-len(words) // 4)
            )
            text = f'<a href="/">{" ".join(words[:n_link_words])}</a> {" ".join(words[n_link_words:])}'
        return f"<{tag}{attribute}>{text}</{tag}>"

    def _passage(self) -> str:
        match self._random.choice(
            ["p"] * 8 + ["heading", "list", "table", "other", "section", "subject"]
        ):
            case "heading":
                tag = self._random.choice(["h2", "h3", "h4"])
                attribute = self._subject() * self._chance(0.3)
                return self._main(tag, self._words(1, 8), attribute) + self._passage()
            case "subject" if self._style != "bare":
                heading = (
                    self._main("h2", self._words(1, 4)) if self._chance(0.7) else ""
                )
                return f"<section{self._subject()}>{heading}{self._passage()}</section>"
            case "list":
                tag = self._random.choice(["ul", "ol"])
                return f"<{tag}>{''.join(self._main('li', self._words(1, 14)) for _ in self._some(2, 5))}</{tag}>"
            case "table":
                return f"<table><tr>{''.join(self._main('td', self._words(1, 3)) for _ in self._some(2, 4))}</table>"
            case "other":
                return self._main(
                    self._random.choice(["blockquote", "pre", "div"]), self._prose()
                )
            case "section" if self._style != "bare":
                return f"<section>{self._passage()}{self._passage()}</section>"
        return self._main(self._paragraph, self._prose())

    def _paragraphs(self, min_count: int, max_count: int) -> str:
        return "".join(
            self._main("p", self._prose()) for _ in self._some(min_count, max_count)
        )

    def _split_article(self, title: str) -> str:
        """Build an article in identical containers separated by adverts, with the title in or before the first."""
        container = self._random.choice(
            [
                "<div>{}</div>",
                '<div class="text">{}</div>',
                '<div class="story-text">{}</div>',
            ]
        )
        adverts = [
            f'<div class="{self._name("advert")}">{self._prose()}</div>',
            "<div>Advertisement</div>",
        ]
        first = self._paragraphs(1, 6)
        rest = "".join(
            self._random.choice(adverts) + container.format(self._paragraphs(1, 6))
            for _ in self._some(1, 2)
        )
        return (
            container.format(title + first)
            if self._chance(0.7)
            else title + container.format(first)
        ) + rest

    def _own_comments(self) -> str:
        """Build comments nested in the article, identifiable by their heading or tags."""
        comments_heading = f"<h2>{self._random.choice(['Comments', '3 comments'])}</h2>"
        random_heading = f"<h2>{self._words(1, 2)}</h2>"
        heading, tag = self._random.choice(
            [
                (comments_heading, "article"),
                (comments_heading, "div"),
                (random_heading, "article"),
                ("", "article"),
            ]
        )
        posts = "".join(
            f"<{tag}><p>{self._prose()}</p></{tag}>" for _ in self._some(1, 5)
        )
        return self._random.choice(["{}", "<section>{}</section>"]).format(
            heading + posts
        )

    def _article(self) -> str:
        title = self._main("h1", self._words(1, 14))
        if self._chance(0.15):
            return self._split_article(title)
        if self._style == "bare":
            return self._box(
                CONTENT_ROLE,
                title + "".join(self._passage() for _ in self._some(3, 12)),
            )
        if self._chance(0.3):
            dateline = f"<p>{self._words(2, 6)}</p>" * self._chance(0.4)
            title = self._box("header", title + dateline + self._perhaps("extras"))
        inline_roles = ("advert", "extras", "notice", "sidebar", "form")
        body = "".join(
            self._passage() + self._perhaps(*inline_roles, chance=0.03)
            for _ in self._some(1, 12)
        )
        article_html = title + (
            self._misnamed("div", body) if self._chance(0.15) else body
        )
        article_html += self._perhaps("menu", "footer", "comments", chance=0.2)
        if self._chance(0.15):
            return f"<article>{article_html}{self._own_comments()}</article>"
        if self._chance(0.15):
            return self._misnamed(self._random.choice(["article", "div"]), article_html)
        return self._box(CONTENT_ROLE, article_html)

    def _neighbour(self) -> str:
        """Build an optional article sibling (comments, teasers, a note or a menu) identifiable only by its position."""
        heading = f"<h3>{self._words(1, 3)}</h3>"
        template = self._random.choice(
            [
                "<div><b>{}</b><p>{}</p></div>",
                "<article><h3><a>{}</a></h3><p>{}</p></article>",
            ]
        )
        entries = "".join(
            template.format(self._words(1, 4), f"{self._words(4, 40)}.")
            for _ in self._some(1, 4)
        )
        menu = " ".join(
            f'<a href="/">{self._words(1, 2)}</a>' for _ in self._some(2, 6)
        )
        note = f"<p>{self._words(4, 40)}.</p>"
        inner_html = self._random.choice(
            [entries, heading + entries, note, heading + note, menu]
        )
        return self._random.choice(
            [self._bare_box, "<section>{}</section>", "", "", ""]
        ).format(inner_html)

    def html(self) -> str:
        def generate_unnamed_boilerplate() -> str:
            boilerplate = self._random.choice(
                ["<div>{}</div>", "<p>{}</p>", "<div><p>{}</p></div>"]
            ).format(self._prose())
            return boilerplate if self._style != "bare" and self._chance(0.3) else ""

        top = (
            self._perhaps("notice", "header", "menu", "advert")
            + generate_unnamed_boilerplate()
        )
        main_column = self._neighbour() + self._article() + self._neighbour()
        if self._chance(0.4):
            main_column = (
                f"<main>{main_column}</main>"
                if self._style == "semantic"
                else self._box(CONTENT_ROLE, main_column)
            )
        middle = (
            self._perhaps("sidebar", chance=0.2)
            + main_column
            + self._perhaps("comments", "sidebar")
        )
        bottom = (
            self._perhaps("form", chance=0.3)
            + generate_unnamed_boilerplate()
            + self._perhaps("footer", chance=0.8)
        )
        page = (
            top + self._random.choice(["{}", "<div>{}</div>"]).format(middle) + bottom
        )
        return f"<html><body>{f'<form>{page}</form>' if self._chance(0.08) else page}</body></html>"


def generate_pages(seeds: range = range(750)) -> list[tuple[str, str]]:
    """Return the HTML and main text of one synthetic page per seed."""
    return [
        (page.html(), "\n".join(page.main_lines)) for page in map(_SyntheticPage, seeds)
    ]
