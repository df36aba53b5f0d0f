"""Held-out synthetic pages in the ``site_layouts`` template format, used to evaluate the extractor but not to tune it."""

UNSEEN_LAYOUTS = [
    "<div class=skip><a>{y}</a></div><header><div class=brand>{y}</div>MENU</header><main><div class=hero><h1>{t}</h1>"
    "<p>{a}</div><div class=rich><p>{a}<figure><img><figcaption>{t}</figure><p>{a}<h3>{t}</h3><p>{a}</div>"
    "<div class=share-row>MENU</div></main><footer><p>{x}</footer>",
    "<div id=entete>MENU</div><div id=corps><h1>{t}</h1><p>{a}<h2>{t}</h2><ul><li>{t}<li>{t}<li>{t}</ul><p>{a}</div>"
    "<div id=avis><h2>{y}</h2><ul><li><b>{y}</b><p>{x}<li><b>{y}</b><p>{x}</ul></div><div id=pied>&copy; {y}</div>",
    "<nav>MENU</nav><main><h1>{t}</h1><section><h2>{t}</h2><ul><li>{t}<li>{a}</ul></section><section><h2>{t}</h2><ul>"
    "<li>{a}<li>{t}<li>{t}</ul></section><section><h2>{t}</h2><ul><li>{t}</ul></section></main><footer>{y}</footer>",
    "<div class=gdpr-wall><p>{x}</div><div class=shell><div class=rail>MENU</div><div class=pane><div class=crumbs>MENU"
    "</div><h1>{t}</h1><p>{a}<div class=note><p>{t}<p>{a}</div><pre>{a}</pre>"
    "<p>{a}<div class=pager>MENU</div></div></div>",
    "<header><h1><a>{y}</a></h1></header><div class=wrap><article><h2>{t}</h2><p>{a}<blockquote>{a}</blockquote><p>{a}"
    "</article><div class=replies><div><p>{y}<p>{x}<div><p>{y}<p>{x}</div></div></div></div>",
    "<div class=bar>MENU</div><main><article><h1>{t}</h1><div><div><p>{a}</div></div><div class=ad-unit>{y}</div><div>"
    "<div><p>{a}</div></div><div><div><h2>{t}</h2></div></div><div><div><p>{a}</div></div></article></main>",
    "<nav>MENU</nav><main><h1>{t}</h1><div class=about><p>{a}<ul><li>{t}<li>{t}</ul></div><div class=specs><h2>{t}</h2>"
    "<dl><dt>{t}<dd>{t}<dt>{t}<dd>{t}</dl></div><div class=ratings><h2>{y}</h2><div class=one><span>{y}</span><p>{x}"
    "</div><div class=one><span>{y}</span><p>{x}</div><div class=one><span>{y}</span><p>{x}</div></div></main>",
    "<p><a>{y}</a> | <a>{y}</a> | <a>{y}</a><hr><h1>{t}</h1><p>{a}<p>{a}<pre>{a}</pre><hr><address>{y}</address>",
    "<form id=aspnetForm><div id=ctl00_hdr>MENU</div><div id=ctl00_ph><h1>{t}</h1><span>{a}<br><br>{a}</span></div>"
    "<div id=ctl00_ftr>{y}</div></form>",
    "<header>MENU</header><main><article><h1>{t}</h1><p>{a}<aside class=pull><p>{y}</aside><p>{a}<ol><li><p>{a}<pre>{t}"
    "</pre><li><p>{a}<pre>{t}</pre></ol></article><nav>MENU</nav></main><dialog open><p>{x}</dialog>",
    "<div class=a1><div class=a2>MENU</div><div class=a3><div class=a4><h1>{t}</h1><p>{a}<p>{a}<p>{a}</div>"
    "<div class=a5><div class=a6><a>{y}</a><p>{x}</div><div class=a6><a>{y}</a><p>{x}</div></div></div></div>",
    "<nav>MENU</nav><div role=main><h1>{t}</h1><div class=chapter><h2>{t}</h2><div class=para>{a}</div><div class=para>"
    "{a}</div></div><div class=chapter><h2>{t}</h2><div class=para>{a}</div><div class=para>{a}</div></div></div>"
    "<div role=contentinfo>{y}</div>",
]
