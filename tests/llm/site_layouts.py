"""Handwritten HTML templates, modeled on common site builders, that the extractor must handle without errors.

``{a}`` is a placeholder for an article paragraph and ``{t}`` for a short article block. ``{x}`` and ``{y}`` are their
boilerplate equivalents outside the article.
"""

import re

from tests.llm.corpus import generate_text

MENU = "<ul><li><a href=/>{y}</a><li><a href=/>{y}</a><li><a href=/>{y}</a></ul>"
SITE_LAYOUTS = [
    "<div id=page class=site><header id=masthead><p class=site-title><a>{y}</a></p><nav>MENU</nav></header>"
    "<div id=primary><main><article class='post hentry'><header class=entry-header><h1>{t}</h1></header>"
    "<div class=entry-content><p>{a}<h2>{t}</h2><p>{a}<p>{a}</div><footer class=entry-footer>{y}</footer></article>"
    "<div id=comments><h2>{y}</h2><ol><li><article><footer>{y}</footer><p>{x}</article></ol></div></main></div>"
    "<div id=secondary class=widget-area><section><h2>{y}</h2>MENU</section></div></div>",
    "<div class=wy-grid><nav class=wy-nav-side>MENU</nav><section class=wy-wrap><div role=navigation>MENU</div>"
    "<div role=main class=document><section id=install><h1>{t}</h1><p>{a}<section id=linux><h2>{t}</h2><p>{a}"
    "<div class=highlight><pre>{t}</pre></div></section><section id=search><h2>{t}</h2><p>{a}</section></section></div>"
    "<footer><p>&copy; {y}</footer></section></div>",
    "<div id=kopf>MENU</div><div id=inhalt><div class=beitrag><h1>{t}</h1><p>{a}<p>{a}<p>{a}</div>"
    "<div class=leserbriefe><div class=brief><b>{y}</b><p>{x}</div><div class=brief><b>{y}</b><p>{x}</div></div></div>"
    "<div id=rechts><h3>{y}</h3>MENU</div><div id=fuss>&copy; {y}</div>",
    "<div id=content><h1>{t}</h1><div id=bodyContent><p>{a}<div id=toc role=navigation>MENU</div><h2>{t}</h2><p>{a}"
    "<ul><li>{t}<li>{t}</ul><h2>{t}</h2><p>{a}<div id=catlinks>MENU</div></div></div><div id=panel>MENU</div>",
    "<div class=cookiebar>{x}</div><div class=mainmenu>MENU</div><article><h1>{t}</h1><p class=standfirst>{a}"
    "<div class=c1><p>{a}<div class=advertbox>{y}</div><p>{a}<aside><h3>{y}</h3>MENU</aside><blockquote><p>{a}"
    "</blockquote></div></article><section><h2>{y}</h2><article><h3><a>{y}</a></h3><p>{x}</article>"
    "<article><h3><a>{y}</a></h3><p>{x}</article></section><div class=pagefooter>{y}</div>",
    "<center><table><tr><td colspan=2><a>{y}</a> | <a>{y}</a><tr><td>MENU<td><h2>{t}</h2>{a}<br><br>{a}<br><br>{a}"
    "</table>&copy; {y}</center>",
    "<div id=root><div class=css-1x9><div class=css-77q>MENU</div><div class=css-k2p><div class=css-0ab><h1>{t}</h1>"
    "</div><div class=css-9zz><p>{a}</div><div class=css-9zz><p>{a}</div><div class=css-9zz><p>{a}</div></div>"
    "<div class=css-5tt>MENU<p>{y}</div></div></div>",
    "<header>MENU</header><main><h1>{t}</h1><p>{a}<section class=ingredients><h2>{t}</h2><ul><li>{t}<li>{t}<li>{t}</ul>"
    "</section><section class=steps><h2>{t}</h2><ol><li>{a}<li>{a}</ol></section><section class=reviews><h2>{y}</h2>"
    "<div class=r><p>{y}<p>{x}</div><div class=r><p>{y}<p>{x}</div></section></main><footer>MENU</footer>",
    "<nav>MENU</nav><div class=container><div class=row><div class=col-8><h1>{t}</h1><dl><dt>{t}<dd>{a}<dt>{t}<dd>{a}"
    "</dl><table><tr><th>{t}<td>{t}</table></div><div class=col-4><div class=card><h4>{y}</h4><p>{x}</div>MENU</div>"
    "</div></div>",
    "<site-top>MENU</site-top><article><hgroup><h1>{t}</h1><p>{t}</hgroup><figure><img><figcaption>{t}</figure><p>{a}"
    "<p><small class=sponsor-note>{y}</small><p>{a}<div class=newsletterbox><p>{x}<form><input></form></div></article>"
    "<div id=disqus_thread><p>{x}</div>",
    "<nav>MENU</nav><main><h1>{t}</h1><p>{a}<p>{a}<div id=comments><p>{x}<p>{x}<p>{x}<p>{x}</div></main>",
    "<header>MENU</header><main><h1>{t}</h1><details><summary>{t}</summary><p>{a}</details><details><summary>{t}"
    "</summary><p>{a}</details><details><summary>{t}</summary><p>{a}</details></main><footer>{y}</footer>",
    "<nav>MENU</nav><article><h1>{t}</h1><p>{a}<ol><li><h2>{t}</h2><p>{a}<li><h2>{t}</h2><p>{a}<li><h2>{t}</h2><p>{a}"
    "</ol></article><aside><p>{x}</aside>",
    "<div class=top>MENU</div><section><h1>{t}</h1><p>{a}<ul><li>{a}<li>{a}</ul></section><section><h3>{y}</h3>"
    "<div><b>{y}</b><p>{x}</div><div><b>{y}</b><p>{x}</div><div><b>{y}</b><p>{x}</div></section>",
    "<nav>MENU</nav><h1>{t}</h1><p>{a}<h2>{t}</h2><ol><li>{a}<li>{a}</ol><div id=comments><h2>{y}</h2><p>{x}<p>{x}"
    "</div><footer>{y}</footer>",
    "<nav>MENU</nav><div class=talk><h1>{t}</h1><div class=q>{t}</div><div class=r>{a}</div><div class=q>{t}</div>"
    "<div class=r>{a}</div><div class=q>{t}</div><div class=r>{a}</div></div><footer>{y}</footer>",
    "<nav>MENU</nav><article class='post has-comments tag-social'><h1>{t}</h1><p>{a}<p>{a}</article>"
    "<div class=comments><p>{x}</div>",
    "<nav>MENU</nav><article><div class=article-header><h1>{t}</h1></div><p>{a}<h2 class=section-header>{t}</h2><p>{a}"
    "<h2 id=related-work>{t}</h2><p>{a}</article>",
    "<nav>MENU</nav><article><h1>{t}</h1><p>{t}</p><section><h2>{y}</h2><article class=comment><p>{x}</article>"
    "<article class=comment><p>{x}</article><article class=comment><p>{x}</article></section></article>",
    "<div>MENU</div><div><h2>{t}</h2><p>{t}<br>{t}<br>{t}<br>{t}<p>{t}<br>{t}<br>{t}<br>{t}</div><div>&copy; {y}</div>",
    "<nav>MENU</nav><main><section><h1>{t}</h1><p>{a}</section><section><h2>{t}"
    "</h2><table><tr><td>{t}<td>{t}<tr><td>{t}"
    "<td>{t}</table></section><section><h2>{t}</h2><section><h3>{t}</h3><p>{a}</section><section><h3>{t}</h3>"
    "<pre>{a}</pre></section></section></main><footer>MENU</footer>",
    "<header>MENU</header><article><h1>{t}</h1><section><header><h2>{t}</h2></header><p>{a}</section><section><header>"
    "<h2>{t}</h2></header><p>{a}</section></article><footer>{y}</footer>",
    "<nav>MENU</nav><article><h1>{t}</h1><p>{a}<ul><li>{t}<ul><li>{t}<li>{t}</ul><li>{t}<ul><li>{t}<li>{t}</ul></ul>"
    "<div class=scroll><table><tr><td>{t}<td>{t}</table></div><p>{a}</article>",
    "<nav>MENU</nav><article><h1>{t}</h1><section id=intro><h2>{t}</h2><p>{a}</section><section id=related-work>"
    "<h2>{t}</h2><p>{a}<p>{a}</section><section id=results><h2>{t}</h2><p>{a}"
    "</section><section id=comments><h2>{y}</h2>"
    "<p>{x}</section></article>",
]


def render_pages(layouts):
    """Yield the rendered HTML and the expected article text for each layout."""
    for layout_index, layout in enumerate(layouts):
        article_blocks = []

        def fill_placeholder(match):
            text = generate_text(
                f"{layout_index} {match.start()}", 45 if match[1] in "ax" else 4
            )
            article_blocks.extend([text] * (match[1] in "at"))
            return text

        yield re.sub(
            r"\{([atxy])}", fill_placeholder, layout.replace("MENU", MENU)
        ), "\n".join(article_blocks)
