"""Synthetic labelled pages for training the extractor when no real training data is available.

The model uses a page's structure rather than its wording, so the pages contain placeholder text in layouts sampled
from the common ones: semantic elements, ``div`` containers with or without descriptive names, and layout tables. Class
names and ids are often missing, unknown or ambiguous, both inside and outside the article, so that the model cannot
rely on them alone.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from skylag.llm.dom import CUE_KEYWORDS

# Semantic HTML tag for each page component.
_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "tool": "form",
}


def generate_training_pages(
    spark: SparkSession, n_pages: int = 800, seed: int = 0
) -> DataFrame:
    """Generate synthetic pages with an ``html`` column and the expected main ``text``."""

    def generate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            htmls, texts = zip(
                *(
                    _PageGenerator(Random(f"{seed}/{page_id}")).page()
                    for page_id in batch["id"].to_pylist()
                )
            )
            yield pa.record_batch({"html": htmls, "text": texts})

    return spark.range(n_pages).mapInArrow(
        generate_partition, "html string, text string"
    )


class _PageGenerator:
    """Generates one random page in document order and records its content blocks."""

    def __init__(self, random: Random):
        self._random, self._content = random, []
        styles = ((0.9, 0.8), (0.9, 1), (0.9, 0.2), (0, 1), (0.3, 0.6), (0, 0), (0, 0))
        self._semantic, self._named = random.choice(styles)
        self._has_classes, self._writes_in_boxes = self._chance(0.6), self._chance(0.1)

    def page(self) -> tuple[str, str]:
        if self._chance(0.06):
            blocks = (self._block() for _ in range(self._random.randint(1, 4)))
            return (
                self._kept(5, 120) if self._chance(0.4) else "".join(blocks)
            ), "\n".join(self._content)
        top_html = self._parts(notice=0.3, header=0.6, menu=0.7, advert=0.4)
        columns = [
            self._parts(sidebar=0.2),
            self._main_column(),
            self._parts(sidebar=0.5),
        ]
        if not self._semantic and self._chance(0.2):
            columns = [
                "<table><tr>",
                *(f"<td>{column}</td>" for column in columns),
                "</tr></table>",
            ]
        body = (
            top_html
            + self._wrapped("".join(columns))
            + self._parts(advert=0.2, footer=0.85, notice=0.2)
        )
        return f"<html><body>{self._wrapped(body)}</body></html>", "\n".join(
            self._content
        )

    def _main_column(self) -> str:
        if self._named == 1 and self._chance(0.1):
            return ""
        menu = self._parts(menu=0.15)
        title_tag = self._random.choice(("h1", "h1", "h1", "h1", "h2", ""))
        title = f"<{title_tag}>{self._kept(2, 12)}</{title_tag}>" if title_tag else ""
        article = ""
        if title_tag == "h1" and self._chance(0.25):
            title = self._box("header", title + self._marked("tool", 0.5))
        has_sections = self._chance(0.3)
        for _ in range(
            self._random.choice((0, 1) if has_sections else (1, 1, 1, 2, 2, 4))
        ):
            blocks = "".join(
                self._block()
                for _ in range(self._random.choice((1, 1, 2, 3, 5, 8, 14)))
            )
            ambiguous_div = f'<div id="{self._random.choice(CUE_KEYWORDS["vague"].split())}">{blocks}</div>'
            wrapped_variants = (
                self._box("content", blocks),
                f"<section>{blocks}</section>",
                ambiguous_div,
            )
            article += self._random.choice((blocks, blocks, blocks, *wrapped_variants))
        article += self._sections() if has_sections else ""
        article += (
            self._marked("tool", 0.2)
            + self._marked("footer", 0.1)
            + self._marked("comment", 0.1)
        )
        article += self._thread() if self._chance(0.15) else ""
        if self._chance(0.2):
            # The article has no container of its own, so the boilerplate that follows is a sibling of its blocks.
            column = (
                menu
                + title
                + article
                + self._marked("advert", 0.2)
                + self._marked("comment", 0.3)
            )
            return (
                f"<main>{column}</main>"
                if self._chance(self._semantic)
                else f"<div>{column}</div>"
            )
        if self._chance(self._semantic):
            article = f"<article>{title}{article}</article>"
        elif title_tag == "h1" and self._chance(0.25):
            article = title + self._box("content", article)
        else:
            article = self._box("content", title + article)
        column = (
            menu + article + self._parts(advert=0.2, sidebar=0.2, comment=0.5, tool=0.2)
        )
        return (
            f"<main>{column}</main>"
            if self._chance(self._semantic / 2)
            else self._wrapped(column)
        )

    def _sections(self, may_nest: bool = True) -> str:
        """Generate article sections that share a structure and class name, as comments and teasers also do."""
        tag = self._random.choice(("div", "section"))
        level = self._random.randint(2, 3)
        n_blocks = self._random.choice((1, 1, 2, 3))
        mix_rate = self._random.choice((0.1, 0.2, 1))
        sections = ""
        for _ in range(self._random.randint(2, 5 if may_nest else 2)):
            heading = f'<h{level} id="{self._slug()}">{self._kept(1, 8)}</h{level}>'
            body = (
                (
                    self._block()
                    if self._chance(mix_rate)
                    else f"<p>{self._kept(15, 120)}</p>"
                )
                for _ in range(n_blocks)
            )
            if may_nest and self._chance(0.25):
                body = [
                    (
                        self._sections(may_nest=False)
                        if self._chance(0.3)
                        else self._list()
                    )
                ]
            sections += f'<{tag} class="part" id="{self._slug()}">{heading}{"".join(body)}</{tag}>'
        if may_nest and self._chance(0.2 * self._named):
            sections += (
                f'<{tag} class="part" id="comments">{self._filling("comment")}</{tag}>'
            )
        return sections

    def _thread(self) -> str:
        """Generate comments that follow the article, identifiable only by their structure or their own class names."""
        tag = self._random.choice(("div", "section"))
        is_named = self._chance(0.4 * self._named)
        author_template = self._random.choice(
            ("<a>{}</a>", "<b>{}</b>", "<p>{}</p>", "" if is_named else "<p>{}</p>")
        )
        comment_tag = self._random.choice(("div", "div", "article"))
        comment_class = "comment" if is_named else "x"
        template = f'<{comment_tag} class="{comment_class}">{author_template.format(self._words(1, 4))}<p>{{}}</p></{comment_tag}>'
        comments = "".join(
            template.format(self._words(3, 90))
            for _ in range(self._random.randint(2, 5))
        )
        thread_class = self._random.choice(
            ("", self._random.choice(CUE_KEYWORDS["vague"].split()))
        )
        return f'<{tag} class="{thread_class}"><h2>{self._words(1, 3)}</h2>{comments}</{tag}>'

    def _slug(self) -> str:
        """Simulate an id derived from heading text, which may collide with another component's keyword."""
        component = self._random.choice(
            ("vague", "vague", "vague", "sidebar", "sidebar", "header", "menu", "tool")
        )
        return (
            self._random.choice(CUE_KEYWORDS[component].split())
            if self._chance(0.3)
            else ""
        )

    def _list(self) -> str:
        max_words = self._random.choice((6, 15, 60))
        return f"<ol>{''.join(f'<li>{self._kept(1, max_words)}' for _ in range(self._random.randint(2, 6)))}</ol>"

    def _block(self) -> str:
        def repeat_element(tag: str, max_words: int) -> str:
            return "".join(
                f"<{tag}>{self._kept(1, max_words)}</{tag}>"
                for _ in range(self._random.randint(2, 4))
            )

        builder_weights = {
            lambda: f"<p>{self._kept(15, 120)}</p>": 50,
            lambda: f"<p>{self._kept(1, 12)}</p>": 20,
            lambda: f"<p>{self._kept(1, 40)}<br>{self._kept(1, 40)}</p>": 3,
            lambda: f"<div>{self._kept(3, 80)}</div>": (
                300 if self._writes_in_boxes else 5
            ),
            lambda: f"{self._kept(5, 80)}<br>": 3,
            lambda: f"<h2>{self._kept(1, 8)}</h2><p>{self._kept(5, 80)}</p>": 6,
            self._list: 5,
            lambda: f"<blockquote>{repeat_element('p', 30)}</blockquote>": 2,
            lambda: f"<pre>{self._kept(2, 30)}</pre>": 2,
            lambda: f"<table><tr>{repeat_element('th', 2)}</tr><tr>{repeat_element('td', 4)}</tr></table>": 2,
            lambda: f"<figure><img><figcaption>{self._kept(2, 15)}</figcaption></figure>": 2,
        }
        (build_block,) = self._random.choices(
            list(builder_weights), list(builder_weights.values())
        )
        component = self._random.choice(
            ("advert", "advert", "sidebar", "notice", "menu")
        )
        links = self._random.choice(
            (f"<a>{self._words(2, 14)}</a>", self._filling("menu"))
        )
        tag = self._random.choice(("span", "a", "small"))
        css_class = self._random.choice(CUE_KEYWORDS[component].split())
        inline = (
            f'<{tag} class="{css_class}">{self._words(2, 35)}</{tag}><br>'
            if self._chance(0.03 * self._named)
            else ""
        )
        return (
            build_block()
            + inline
            + self._marked(component, 0.08)
            + (self._box(component, links) if self._chance(0.05) else "")
        )

    def _parts(self, **probabilities: float) -> str:
        return "".join(
            self._box(component, self._filling(component))
            for component, p in probabilities.items()
            if self._chance(p)
        )

    def _marked(self, component: str, probability: float) -> str:
        """Randomly generate a boilerplate component inside the article, identifiable only by its tag or class name."""
        return (
            self._box(component, self._filling(component), marked=True)
            if self._chance(probability * self._named)
            else ""
        )

    def _filling(self, component: str) -> str:
        def repeat_template(template: str, max_count: int, max_words: int) -> str:
            count = self._random.randint(1, max_count)
            return "".join(
                template.format(self._words(1, 4), self._words(3, max_words))
                for _ in range(count)
            )

        is_list = self._chance(0.5)
        links = (
            "<ul>" + repeat_template("<li><a>{}</a></li>", 6, 3) + "</ul>"
            if is_list
            else repeat_template("<a>{}</a> ", 8, 3)
        )
        prose = self._random.choice(
            ("{}", "<p>{}</p>", "<p>{} <a>more</a></p>")
        ).format(self._words(2, 35))
        heading = f"<h3>{self._words(1, 3)}</h3>" if self._chance(0.6) else ""
        teaser_template = "<div><a>{}</a><p>{}</p></div>"
        comment_body = (
            self._random.choice(
                ("<a>{}</a><p>", "<b>{}</b><p>", "<p>{}</p><p>", "<p>{}: ")
            )
            + "{}</p>"
        )
        tag = self._random.choice(
            ("div", "div", "li", "article" if self._semantic else "div")
        )
        css_class = "comment" if self._chance(0.4 * self._named) else ""
        comment_template = f"<{tag} class='{css_class}'>{comment_body}{self._random.choice(('', '<a>reply</a>'))}</{tag}>"
        if self._semantic > 0.5 and self._chance(0.4):
            tag, comment_template = "p", "<p>{} {}</p>"
        variants = {
            "menu": (links,),
            "header": (
                links,
                prose,
                f"<h1><a>{self._words(1, 3)}</a></h1>{links}",
                f"<h1>{self._words(1, 3)}</h1>",
            ),
            "footer": (
                f"&copy; {self._words(2, 25)}",
                f"{links}<p>&copy; {self._words(2, 12)}</p>",
                prose + links,
            ),
            "sidebar": (
                heading + links,
                heading + prose + links,
                heading + repeat_template(teaser_template, 3, 25),
            ),
            "notice": (prose,),
            "advert": (prose, f"<a>{self._words(2, 10)}</a>"),
            "comment": (
                heading
                + ("<ol>{}</ol>" if tag == "li" else "{}").format(
                    repeat_template(comment_template, 5, 90)
                ),
            ),
            "tool": (
                links,
                f"{heading}<label>{self._words(1, 10)}</label><input>",
                prose,
            ),
        }
        return self._random.choice(variants[component])

    def _box(self, component: str, inner_html: str, marked: bool = False) -> str:
        tag = (
            _SEMANTIC_TAGS[component]
            if component in _SEMANTIC_TAGS and self._chance(self._semantic)
            else "div"
        )
        is_named = (
            self._chance(0.3) if tag != "div" else marked or self._chance(self._named)
        )
        keywords = CUE_KEYWORDS[
            (
                "vague"
                if component != "content" and not marked and self._chance(0.2)
                else component
            )
        ].split()
        css_class = (
            self._random.choice(keywords)
            if is_named
            else f"x{self._random.randrange(1000)}"
        )
        css_class = css_class if is_named or self._has_classes else ""
        if inner_html.startswith("<ol>") and self._chance(0.5):
            tag = "ol"
            inner_html = inner_html.removeprefix("<ol>").removesuffix("</ol>")
        return f'<{tag} class="{css_class}{" post" if self._chance(0.1 * self._named) else ""}">{inner_html}</{tag}>'

    def _wrapped(self, inner_html: str) -> str:
        """Randomly wrap the HTML in a container, whose tag or class name may be misleading."""
        wrappers = (
            "<div>{}</div>",
            '<div id="page">{}</div>',
            '<div class="content">{}</div>',
        )
        misleading_wrappers = (
            '<div class="with-sidebar">{}</div>',
            '<div class="has-ads">{}</div>',
            "<form>{}</form>",
        )
        if self._chance(0.6):
            return inner_html
        return self._random.choice(
            misleading_wrappers if self._chance(0.15) else wrappers
        ).format(inner_html)

    def _kept(self, min_words: int, max_words: int) -> str:
        """Generate a content block and record it as expected text. A prefix of the block may be a link."""
        text = self._words(min_words, max_words)
        self._content.append(text)
        link_length = self._random.randint(0, 30) if self._chance(0.2) else 0
        return f"<a>{text[:link_length]}</a>{text[link_length:]}"

    def _words(self, min_words: int, max_words: int) -> str:
        first_word = "".join(
            self._random.choices(string.ascii_lowercase, k=self._random.randint(3, 8))
        )
        return first_word + " lorem" * (self._random.randint(min_words, max_words) - 1)

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
