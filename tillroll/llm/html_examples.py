"""Generate a small training set of labelled text blocks from synthetic pages with common layouts.

The block classifier uses no lexical features, so the pages need only two words: one for article content and
one for boilerplate. Each page section is identified by a semantic tag or a class, or is left unmarked.
"""

import random
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.html_blocks import FEATURES, block_features, text_blocks

_CONTENT, _OTHER = "story", "other"


class _PageGenerator(random.Random):
    def text(
        self,
        tag: str,
        word: str,
        min_words: int,
        max_words: int,
        link_density: float = 0,
        name: str = "",
    ) -> str:
        num_words = round(min_words * (max_words / min_words) ** self.random())
        num_link_words = round(num_words * link_density)
        plain_text = f"{word} " * (num_words - num_link_words)
        link_text = f"{word} " * num_link_words
        return f'<{tag} class="{name}">{plain_text}<a href="/">{link_text}</a></{tag}>'

    def several(
        self, min_count: int, max_count: int, generate: Callable[..., str], *args
    ) -> str:
        return "".join(
            generate(*args) for _ in range(self.randint(min_count, max_count))
        )

    def wrapped(
        self, inner_html: str, tag: str, name: str, unmarked_prob: float
    ) -> str:
        marked_html = self.choice(
            [
                f'<{tag} class="{name}">{inner_html}</{tag}>',
                f'<div class="{name}">{inner_html}</div>',
            ]
        )
        unmarked_html = self.choice(
            [
                f"<div>{inner_html}</div>",
                f"<table><tr><td>{inner_html}</td></tr></table>",
            ]
        )
        return unmarked_html if self.random() < unmarked_prob else marked_html

    def links(self) -> str:
        return f"<ul>{self.several(2, 6, self.text, 'li', _OTHER, 1, 8, self.choice([1, 1, 0.8]))}</ul>"

    def remark(self) -> str:
        return f"<div>{self.text('div', _OTHER, 1, 5, self.choice([0, 0.6]))}{self.text('p', _OTHER, 3, 90)}</div>"

    def furniture(self, name: str, unmarked_prob: float) -> str:
        text_args = (
            self.choice(["p", "div", "td"]),
            _OTHER,
            2,
            40,
            self.choice([0, 0, 0.2, 0.6]),
        )
        title = self.text("h3", _OTHER, 1, 4)
        layouts = {
            "header": (
                "header",
                self.text(
                    self.choice(["h1", "div"]), _OTHER, 1, 6, self.choice([0, 1])
                ),
            ),
            "menu": (
                "nav",
                self.choice([self.links(), self.text("div", _OTHER, 4, 20, 0.8)]),
            ),
            "sidebar": (
                "aside",
                title + self.links() + self.several(0, 2, self.text, *text_args),
            ),
            "comments": ("section", title + self.several(1, 4, self.remark)),
            "query": ("form", self.text("div", _OTHER, 1, 6)),
            "footer": (
                "footer",
                self.text(*text_args) + self.choice(["", self.links()]),
            ),
        }
        if name not in layouts and self.random() < 0.5:
            return self.text(
                *text_args, name="" if self.random() < unmarked_prob else name
            )
        tag, inner_html = layouts.get(name, ("div", self.text(*text_args)))
        return (
            f"<form>{inner_html}</form>"
            if tag == "form"
            else self.wrapped(inner_html, tag, name, unmarked_prob)
        )

    def passage(self, tag: str) -> str:
        """Generate a random fragment of article content or inline boilerplate."""
        weights = {
            self.text(tag, _CONTENT, 15, 200, self.choice([0, 0, 0.1, 0.3])): 16,
            self.text("p", _CONTENT, 1, 15, self.choice([0, 0, 0.4])): 6,
            self.text("h2", _CONTENT, 1, 10): 2,
            self.text("blockquote", _CONTENT, 5, 60): 1,
            f"<ul>{self.several(2, 4, self.text, 'li', _CONTENT, 1, 20)}</ul>": 2,
            f"<table><tr>{self.several(2, 4, self.text, 'td', _CONTENT, 1, 5)}</tr></table>": 1,
            self.furniture(self.choice(["ad", "ad", "query", "sidebar"]), 0): 3,
            self.links(): 1,
        }
        return self.choices(list(weights), list(weights.values()))[0]

    def article(self, unmarked_prob: float) -> str:
        tag = self.choices(["p", "div"], [6, 1])[0]

        def generate_section(max_passages: int) -> str:
            paragraph = self.text(tag, _CONTENT, 30 if unmarked_prob else 1, 150)
            return "".join(
                self.sample(
                    [paragraph, self.several(0, max_passages, self.passage, tag)], 2
                )
            )

        sections = self.several(
            2,
            4,
            lambda: f"<section>{self.text('h2', _CONTENT, 1, 8)}{generate_section(4)}</section>",
        )
        body = self.choices(
            [generate_section(10), f"<div>{generate_section(10)}</div>", sections],
            [3, 1, 2 - 1.5 * unmarked_prob],
        )[0]
        article = self.wrapped(
            self.text("h1", _CONTENT, 1, 16) + body, "article", "post", unmarked_prob
        )
        # Prose next to an <article> element, such as unmarked comments, is boilerplate regardless of its length.
        sibling_html = (
            f"<div>{self.several(1, 3, self.text, 'p', _OTHER, 20, 300)}</div>"
        )
        return article + sibling_html * (
            article.startswith("<article") and self.random() < 0.4
        )

    def page(self) -> str:
        unmarked_prob = self.choice([0, 0.5, 1])
        top, side, bottom = (
            "".join(
                self.furniture(name, unmarked_prob)
                for name in names
                if self.random() < 0.6
            )
            for names in (
                ["notice", "header", "menu", "ad"],
                ["comments", "sidebar"],
                ["query", "footer"],
            )
        )
        return (
            top
            + self.wrapped(
                self.article(unmarked_prob) + side,
                "main",
                "content",
                max(unmarked_prob, 0.6),
            )
            + bottom
        )


def generate_example_pages(num_pages: int, seed: int = 0) -> list[str]:
    """Generate synthetic HTML pages in which every word of article content is ``story``."""
    generator = _PageGenerator(seed)
    return [generator.page() for _ in range(num_pages)]


def generate_labelled_blocks(spark: SparkSession, num_pages: int = 350) -> DataFrame:
    """Return the ``FEATURES`` and is_content label for every block in ``num_pages`` synthetic pages."""
    columns, rows = (*FEATURES, "is_content"), []
    for blocks in map(text_blocks, generate_example_pages(num_pages)):
        for block, features in zip(blocks, block_features(blocks)):
            rows.append(
                dict(
                    zip(
                        columns,
                        map(float, (*features, block.text.startswith(_CONTENT))),
                    )
                )
            )
    return spark.createDataFrame(pa.Table.from_pylist(rows))
