"""Handwritten HTML pages that mimic common site layouts, filled with synthetic text.

All pages are held out from the extractor's training data. The main text of each is `EXPECTED_TEXT`.
"""

from tests.llm import corpus

A, B, C, X, Y = (
    corpus.prose(seed, count) for seed, count in enumerate([55, 40, 70, 35, 90], 20)
)
EXPECTED_TEXT = f"The title\n{A}\n{B}\nA subheading\n{C}"

LINK_LIST_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Link number {n}</a></li>' for n in range(5))
    + "</ul>"
)
TITLE = "<h1>The title</h1>"
FIRST = f"<p>{A}</p><p>{B}</p>"
REST = f"<h2>A subheading</h2><p>{C}</p>"

SITE_LAYOUTS = {
    "blog theme": f"""<div id="page" class="site"><header id="masthead" class="site-header">
        <p class="site-title">Blog</p><nav class="main-navigation">{LINK_LIST_HTML}</nav></header>
        <div id="content" class="site-content">
        <main id="main" class="site-main"><article id="post-7" class="post-7 post type-post hentry category-social">
        <header class="entry-header">{TITLE}<div class="entry-meta">Posted on Monday by Kim</div></header>
        <div class="entry-content">{FIRST}{REST}
        <div class="sharedaddy sd-sharing-enabled">Share this: {LINK_LIST_HTML}</div></div>
        <footer class="entry-footer">Filed under News</footer></article><div id="comments" class="comments-area">
        <h2>2 thoughts on it</h2><ol class="comment-list"><li><article class="comment-body">
        <div class="comment-content"><p>{Y}</p></div></article></li></ol></div></main>
        <aside id="secondary" class="widget-area"><p>{X}</p></aside></div></div>""",
    "documentation": f"""<div class="wy-grid-for-nav"><nav class="wy-nav-side">{LINK_LIST_HTML}</nav>
        <section class="wy-nav-content-wrap"><div class="wy-nav-content"><div role="navigation">{LINK_LIST_HTML}</div>
        <div role="main" class="document"><section id="the-title">{TITLE}{FIRST}<section id="search-syntax">{REST}
        </section></section></div><footer><p>© Copyright the authors.</p></footer></div></section></div>""",
    "encyclopedia": f"""<div id="head">{LINK_LIST_HTML}</div><div id="content" role="main">{TITLE}<div id="bodyContent">
        <div class="parser-output">{FIRST}<div id="toc" class="toc"><h2>Contents</h2>{LINK_LIST_HTML}</div>
        <h2><span class="headline" id="Popular_culture">A subheading</span></h2><p>{C}</p></div></div></div>
        <div id="panel">{LINK_LIST_HTML}</div><div id="footer" role="contentinfo"><p>{X}</p></div>""",
    "journal": f"""<header>{LINK_LIST_HTML}</header><main><article>{TITLE}<section id="introduction">{FIRST}</section>
        <section id="discussion">{REST}</section></article><aside><h2>Cited by</h2><p>{X}</p></aside></main>""",
    "grid framework": f"""<div class="navbar navbar-default">{LINK_LIST_HTML}</div><div class="container"><div class="row">
        <div class="col-md-8">{TITLE}{FIRST}{REST}</div><div class="col-md-4"><div class="card"><h4>About</h4>
        <p>{X}</p></div><div class="card"><h4>Archive</h4>{LINK_LIST_HTML}</div></div></div></div>""",
    "generated class names": f"""<div id="app"><div class="css-1x9">{LINK_LIST_HTML}</div><main><article class="css-7hq">
        <header class="css-0a">{TITLE}</header><section name="articleBody"><div class="css-53u">{FIRST}</div>
        <div id="story-ad-1-wrapper"><p>Advertisement</p></div><div class="css-53u">{REST}</div></section></article>
        </main><div class="css-9z"><p>© The paper</p>{LINK_LIST_HTML}</div></div>""",
    "utility classes": f"""<div class="flex flex-col"><div class="sticky top-0">{LINK_LIST_HTML}</div>
        <div class="mx-auto max-w-3xl">{TITLE}<div class="prose prose-lg">{FIRST}{REST}</div></div>
        <div class="border-t py-8"><p>Subscribe to hear of new posts.</p></div></div>""",
    "server forms": f"""<form id="aspnetForm"><div id="ctl00_Menu">{LINK_LIST_HTML}</div><table><tr><td id="leftCol">{LINK_LIST_HTML}</td>
        <td id="ctl00_Body">{TITLE}{FIRST}{REST}</td></tr></table><div id="ctl00_Footer">{X}</div></form>""",
    "news with inserts": f"""<div class="cookie-consent"><p>{X}</p></div><header><h1>The paper</h1>{LINK_LIST_HTML}</header>
        <article class="story story--sponsored-free">{TITLE}<p class="byline">By Kim Lee</p><div class="story__body">
        {FIRST}<div class="related-stories"><h3>Read next</h3>{LINK_LIST_HTML}</div><div class="newsletter-signup"><p>{X}</p>
        </div>{REST}</div><div class="author-card"><p>{X}</p></div></article>""",
    "line breaks": f"""<center>{LINK_LIST_HTML}</center><div id="text">{TITLE}{A}<br><br>{B}<h3>A subheading</h3>{C}</div>
        <hr><small>© Somebody. All rights reserved.</small>""",
    "hosted blog": f"""<div class="header-outer"><h1 class="title">My blog</h1></div><div class="main-outer">
        <div class="widget Blog"><div class="post hentry"><h3 class="post-title entry-title">The title</h3>
        <div class="post-body entry-content">{FIRST}{REST}</div><div class="post-footer">Posted by Kim</div></div>
        <div class="comments"><h4>1 comment:</h4><p>{X}</p></div></div>
        <div class="sidebar"><div class="widget Profile"><p>{X}</p></div></div></div>""",
    "long thread": f"""<nav>{LINK_LIST_HTML}</nav><div class="wrap"><div>{TITLE}{FIRST}{REST}</div><div><h3>12 Comments</h3>
        {f"<div><b>Someone</b><p>{Y}</p></div>" * 12}</div></div>""",
}
