"""A small set of pages labelled with their main text, used to train the default block tree.

All pages are synthetic: a randomly structured article surrounded by random boilerplate. Block
features do not depend on the actual words, so the text is random hex digits.
"""

import re
from collections.abc import Iterator
from random import Random

# In the templates below, {3-9} is a placeholder for three to nine words.
_HEADLINE = "<h1>{1-14}</h1>"
_PARAGRAPHS = ("<p>{1-12}</p>", "<p>{10-60}</p>", "<p>{40-250}</p>")
_ARTICLE_PARTS = _PARAGRAPHS * 3 + (
    '<p>{5-40} <a href="/">{1-4}</a> {1-40}</p>',
    '<p><a href="/">{1-5}</a> {6-14} <a href="/">{1-4}</a> {3-6}</p>',
    "<h2>{1-8}</h2>",
    "<ul><li>{1-5}</li><li>{3-20}</li><li>{1-9}</li></ul>",
    "<blockquote>{4-50}</blockquote>",
    "<pre>{2-30}</pre>",
    "<div>{20-120}</div>",
)
_ARTICLE_WRAPPERS = (
    "<article>@</article>",
    "<main>@</main>",
    '<div class="post-content">@</div>',
)

_MENU = "<ul>" + '<li><a href="/">{1-3}</a></li>' * 3 + "</ul>"
_LINK_LISTS = (
    f"<div>{_MENU}</div>",
    '<div><a href="/">{1-2}</a> | <a href="/">{1-2}</a> | <a href="/">{1-3}</a></div>',
    '<p>{0-1} <a href="/">{5-14}</a></p>',
)
_MARKED_BOILERPLATE = (
    f"<nav>{_MENU}</nav>",
    "<header><h2>{1-4}</h2><p>{3-10}</p></header>",
    "<footer>{3-40}</footer>",
    "<aside><h3>{1-3}</h3><p>{10-90}</p></aside>",
    '<div class="ad">{1-40}</div>',
    '<p class="notice">{8-70}</p>',
    "<form><p>{4-20}</p><label>{1-2}</label><input></form>",
    '<section id="comments"><h2>{1-3}</h2><div><b>{1-2}</b><p>{2-200}</p></div></section>',
)
_UNMARKED_BOILERPLATE = (
    "<div><p>{2-14}</p></div>",
    '<div><p>{8-25} <a href="/">{1-3}</a></p></div>',
    f"<div><h3>{{1-3}}</h3>{_MENU}</div>",
    "<div>{1-8}</div>",
)


def generate_labelled_pages(
    count: int = 240, seed: int = 1
) -> Iterator[tuple[str, str]]:
    """Yield (HTML, main text) pairs.

    Semantic markup identifies the article, the boilerplate, both or neither.
    """
    rng = Random(seed)

    def render(templates: list[str]) -> list[str]:
        def generate_words(bounds: re.Match) -> str:
            word_count = rng.randint(int(bounds[1]), int(bounds[2]))
            return rng.randbytes(3 * word_count).hex(" ", 3)

        return [
            re.sub(r"\{(\d+)-(\d+)\}", generate_words, template)
            for template in templates
        ]

    for page_index in range(count):
        mark_article = page_index % 2
        mark_boilerplate = page_index % 3
        parts = [_HEADLINE, *rng.choices(_ARTICLE_PARTS, k=rng.randint(0, 8))]
        inserts = _LINK_LISTS + (_MARKED_BOILERPLATE if mark_boilerplate else ())
        boilerplate = inserts + _UNMARKED_BOILERPLATE
        if mark_article:
            parts = [
                f"<div>{part}</div>" if rng.random() < 0.3 else part for part in parts
            ]
            boilerplate += ("<div><p>{20-200}</p><p>{5-80}</p></div>",)
        else:
            # An unmarked article is only detectable if it has more text than its surroundings.
            parts.insert(rng.randint(1, len(parts)), "<p>{70-200}</p>")
        parts = render(parts)
        blocks = re.split(r"<[^>]*>", re.sub(r"</?a\b[^>]*>", "", "".join(parts)))

        for insert in render(rng.choices(inserts, k=rng.randint(0, 2))):
            parts.insert(rng.randint(1, len(parts)), insert)
        wrapper = rng.choice(_ARTICLE_WRAPPERS) if mark_article else "<div>@</div>"
        before, after = (
            render(rng.choices(boilerplate, k=rng.randint(0, 4))) for _ in range(2)
        )
        page = [*before, wrapper.replace("@", "".join(parts)), *after]
        yield "".join(page), "\n".join(filter(None, blocks))
