"""Generate the small labelled training set for the default block classifier: common page layouts with filler text.

The classifier uses no lexical features, so filler works as well as real prose. Each layout uses one of three markup
styles: HTML5 landmarks, descriptive class names, or bare ``div`` elements with no semantic hints.
"""

from __future__ import annotations

import itertools
import random

# Maps each page component to its (landmark element, class name).
_PAGE_COMPONENTS = {
    "menu": ("nav", "menu"),
    "masthead": ("header", "masthead"),
    "notice": ("dialog", "cookie-notice"),
    "advert": ("aside", "advert"),
    "sidebar": ("aside", "sidebar"),
    "comments": ('section id="comments"', "comments"),
    "footer": ("footer", "site-footer"),
    "main": ("main", "content"),
    "article": ("article", "post"),
}


def generate_labelled_pages(count: int = 600, seed: int = 0) -> list[tuple[str, str]]:
    """Return ``count`` synthetic (page HTML, main text) pairs."""
    rng = random.Random(seed)
    return [
        _LayoutGenerator(rng, ("landmarks", "classes", "bare")[i % 3]).page()
        for i in range(count)
    ]


class _LayoutGenerator:
    def __init__(self, rng: random.Random, style: str) -> None:
        self._chance, self._style = rng, style
        self._serial, self._main = itertools.count(), []

    def page(self) -> tuple[str, str]:
        top = self._some(0.6, self._notice, self._masthead, self._menu, self._advert)
        middle = self._article() + self._some(
            0.4, self._advert, self._comments, self._sidebar
        )
        if self._chance.random() < 0.4:
            middle = self._part("main", middle)
        bottom = self._some(0.3, self._sidebar, self._form) + self._some(
            0.9, self._footer
        )
        return f"<html><body>{top}{middle}{bottom}</body></html>", "\n\n".join(
            self._main
        )

    def _some(self, probability: float, *builders) -> str:
        return "".join(
            build() for build in builders if self._chance.random() < probability
        )

    def _part(self, name: str, inner_html: str, always_marked: bool = False) -> str:
        """Wrap a component in its markup, or sometimes a plain ``div``, as even well-structured pages do."""
        landmark, class_name = _PAGE_COMPONENTS[name]
        if self._style == "bare" or (not always_marked and self._chance.random() < 0.2):
            return f"<div>{inner_html}</div>"
        if self._style == "classes":
            return f'<div class="{class_name}">{inner_html}</div>'
        return f"<{landmark}>{inner_html}</{landmark.split()[0]}>"

    def _words(self, min_words: int, max_words: int) -> str:
        count = round(min_words * (max_words / min_words) ** self._chance.random())
        return f"w{next(self._serial)}" + " word" * (count - 1)

    def _link(self, max_words: int) -> str:
        return f'<a href="/">{self._words(1, max_words)}</a>'

    def _links(self, max_words: int) -> str:
        links = [self._link(max_words) for _ in range(self._chance.randint(2, 6))]
        if self._chance.random() < 0.4:
            return f"<div>{' | '.join(links)}</div>"
        return f"<ul>{''.join(f'<li>{link}</li>' for link in links)}</ul>"

    def _blurb(self, min_words: int, max_words: int) -> str:
        text = self._words(min_words, max_words) + (
            f" {self._link(3)}" if self._chance.random() < 0.4 else ""
        )
        return f"<p>{text}</p>" if self._chance.random() < 0.5 else text

    def _menu(self) -> str:
        return self._part("menu", self._links(2))

    def _masthead(self) -> str:
        tag = self._chance.choice(["h1", "div", "div"])
        site_name = (
            self._link(3)
            if self._style == "bare" or self._chance.random() < 0.5
            else self._words(1, 3)
        )
        return self._part("masthead", f"<{tag}>{site_name}</{tag}>{self._blurb(2, 10)}")

    def _notice(self) -> str:
        return self._part("notice", self._blurb(8, 50))

    def _advert(self, always_marked: bool = False) -> str:
        return self._part("advert", self._blurb(1, 30), always_marked)

    def _sidebar(self) -> str:
        about = self._some(0.5, lambda: self._blurb(8, 60))
        return self._part(
            "sidebar", f"<h3>{self._words(1, 3)}</h3>{about}{self._links(9)}"
        )

    def _form(self) -> str:
        return f"<form>{self._blurb(3, 25)}<input></form>"

    def _comments(self, always_marked: bool = False) -> str:
        authors = [
            self._chance.choice([self._link(2), self._words(1, 4)])
            for _ in range(self._chance.randint(1, 4))
        ]
        tag = (
            self._chance.choice(["div", "article"])
            if self._style == "landmarks"
            else "div"
        )
        entries = "".join(
            f"<{tag}><div>{author}</div><p>{self._words(3, 70)}</p></{tag}>"
            for author in authors
        )
        return self._part(
            "comments",
            f"<h3>{self._words(1, 3)}</h3>{entries}",
            always_marked or tag == "article",
        )

    def _footer(self) -> str:
        copyright_sign = self._chance.choice(["", "&copy; ", "&copy; "])
        return self._part(
            "footer",
            self._some(0.5, lambda: self._links(2))
            + copyright_sign
            + self._words(2, 30),
        )

    def _kept(self, tag: str, min_words: int, max_words: int) -> str:
        text = markup = self._words(min_words, max_words) + (
            " ©" if self._chance.random() < 0.03 else ""
        )
        if tag == "p" and text.count(" ") > 4 and self._chance.random() < 0.25:
            link_text = self._words(1, 6)
            text, markup = f"{text} {link_text}", f'{text} <a href="/">{link_text}</a>'
        self._main.append(text)
        return f"<{tag}>{markup}</{tag}>"

    def _article(self) -> str:
        is_marked = self._style != "bare"
        max_words = self._chance.choice(
            [8, 60, 200, 400] if is_marked else [60, 200, 400]
        )
        parts = [self._some(0.85, lambda: self._kept("h1", 1, 16))]
        if is_marked and self._chance.random() < 0.25:
            parts = [
                self._part("masthead", parts[0] + self._blurb(2, 8), always_marked=True)
            ]
        paragraph_tag = "div" if self._chance.random() < 0.15 else "p"
        for _ in range(self._chance.randint(1 if is_marked else 2, 9)):
            parts.append(
                self._kept(
                    paragraph_tag,
                    1 if self._chance.random() < 0.4 else max_words // 6,
                    max_words,
                )
            )
            parts.append(
                self._some(
                    0.05,
                    lambda: self._kept("h2", 1, 9),
                    lambda: self._kept("blockquote", 3, 50),
                    lambda: f"<ul>{''.join(self._kept('li', 1, 20) for _ in range(3))}</ul>",
                    lambda: f"<table><tr>{''.join(self._kept('td', 1, 4) for _ in range(3))}</tr></table>",
                    lambda: self._advert(always_marked=True),
                    lambda: self._links(8),
                )
            )
        if self._chance.random() < 0.3:
            split_at = self._chance.randrange(1, len(parts))
            parts = [
                parts[0],
                *(
                    f"<div>{''.join(section)}</div>"
                    for section in (parts[1:split_at], parts[split_at:])
                ),
            ]
        if is_marked:
            parts.append(self._some(0.15, lambda: self._comments(always_marked=True)))
        return self._part("article", "".join(parts), always_marked=True)
