"""Made-up web pages that teach the page extractor what main text looks like.

Elements with the attribute ``data-main`` and everything inside them are main text, but for
elements marked ``data-other`` inside. The attributes are ignored when features are taken.
"""

_LONG = (
    "The council met on Monday to discuss the new bridge, and after three hours of debate the members agreed "
    "that work should begin before winter. Residents had asked for a second lane, which will follow next year."
)
_SHORT = "It rained."
_LINKS = '<ul><li><a href="/a">Home</a></li><li><a href="/b">World news</a></li><li><a href="/c">About us</a></li></ul>'
_REPLY = "I do not agree with this at all, my street has been closed for months and nobody has told us why."

PAGES = [
    f"<nav>{_LINKS}</nav><div class='ad'>Buy two lamps and pay for one only, this week in all our shops.</div>"
    f"<article data-main><h1>Bridge</h1><p>{_LONG}</p><p>{_SHORT}</p></article><footer>&copy; Daily Paper. All rights reserved.</footer>",
    f"<header><div class='logo'>Daily Paper</div>{_LINKS}</header><main data-main><h1>A | b | c</h1><p>{_SHORT}</p></main><footer><p>{_LONG}</p></footer>",
    f"<div id='menu'>{_LINKS}</div><div id='content' data-main><h2>News</h2><p>{_LONG}</p><ul><li>{_SHORT}</li><li>Two lanes</li></ul></div>"
    f"<div id='sidebar'><h3>Most read</h3>{_LINKS}</div><div id='footer'>Contact and imprint</div>",
    f"<div class='cookie-notice'><p>We use cookies to make this site better for you. Read our policy.</p></div><article data-main><header><h1>Bridge</h1></header>"
    f"<p>{_LONG}</p><blockquote><p>{_LONG}</p></blockquote></article><section class='comments'><h3>Comments</h3><div class='comment'><p>{_REPLY}</p></div></section>",
    f"<div class='wrapper'><div class='top-banner'>{_SHORT}</div><div class='post' data-main><h1>Title</h1><p>{_LONG}</p><p>{_LONG}</p>"
    f"<div class='share' data-other>Share this <a href='#'>page</a></div></div><div class='related'><h3>Related</h3>{_LINKS}</div></div>",
    f"<article data-main><h1>Bridge</h1><p>{_LONG}</p><form class='newsletter' data-other><p>Get our letter every morning in your mail.</p></form>"
    f"<p>{_SHORT}</p><aside data-other><p>{_LONG}</p></aside></article><section id='comments'><article class='comment'><p>{_REPLY}</p></article></section>",
    f"<table><tr><td class='nav'>{_LINKS}</td><td class='text' data-main><p>{_LONG}</p><p>{_LONG}</p></td></tr></table><div class='copyright'>{_SHORT}</div>",
    f"<p data-main>{_LONG}</p><p data-main>{_LONG}</p>",
    f"<div class='entry-content' data-main><p>{_SHORT}</p><pre>x = 1</pre><table><tr><td>Lane</td><td>2</td></tr></table></div><div class='widget'><p>{_LONG}</p></div>",
    f"<div role='navigation'>{_LINKS}</div><section class='story' data-main><h1>x x x x</h1><p>{_SHORT}</p><figure><figcaption>The bridge</figcaption></figure></section>"
    f"<div class='advert'><p>{_LONG}</p></div><ol class='comment-list'><li><p>{_REPLY}</p></li><li><p>{_SHORT}</p></li></ol>",
    f"<aside><h2>Weather</h2><p>{_LONG}</p></aside><article data-main><p>{_SHORT}</p></article><div class='promo'>{_SHORT}</div>",
    f"<div class='breadcrumb'><a href='/'>Home</a> / News</div><main><article data-main><h1>Bridge</h1><h2>{_SHORT}</h2><p>{_LONG}</p></article></main><div class='notice'><p>{_SHORT}</p></div>",
    f"<header><h1>Daily Paper</h1><p>{_SHORT}</p></header><div><div data-main><h2>Bridge</h2><p>{_LONG}</p><p>{_LONG}</p></div></div><footer>{_LINKS}</footer>",
    f"<form><p>Search all pages</p></form><article data-main><div><p>{_SHORT}</p></div><div><p>{_LONG}</p></div></article><div class='comments-area'><p>{_REPLY}</p></div>",
    f"<nav>{_LINKS}</nav><div class='ad'>{_LONG}</div><article data-main><h1>{_SHORT}</h1><p>{_SHORT}</p></article><footer>{_SHORT}</footer>",
    f"<nav>{_LINKS}</nav><div class='ad'>{_SHORT}</div><article data-main><p>No</p></article><footer>{_LONG}</footer>",
    "<header>Daily Paper</header><article data-main><h1>Yes</h1><p>No</p><p>No</p></article><aside>Weather</aside><footer>Imprint</footer>",
    f"<div class='menu'>{_LINKS}</div><div class='article-body' data-main><h1>Yes</h1><p>No</p></div><div class='footer'>{_SHORT}</div>",
    f"<nav>{_LINKS}</nav><main data-main><p>{_SHORT}</p><ul><li>One</li><li>Two</li></ul></main><section class='comments'><p>{_SHORT}</p></section>",
    "<article data-main><h1>Yes</h1></article><footer>Imprint</footer>",
    f"<h1 data-main>Bridge</h1><p data-main>{_SHORT}</p><p data-main>{_LONG}</p><div class='social'>{_SHORT}</div>",
    f"<article data-main><h1>Yes</h1><figure><figcaption>The bridge</figcaption></figure><table><tr><td>2</td></tr></table><div><p>{_SHORT}</p></div></article>",
    f"<p data-main>{_SHORT}</p><p data-main>{_SHORT}</p>",
    "<h1 data-main>Yes</h1><p data-main>No</p>",
    f"<div data-main><p>{_SHORT}</p></div>",
    "<p data-main>No</p>",
    f"<p data-main>{_SHORT}</p>",
    f"<main data-main><p>{_SHORT}</p><form data-other><p>Mail</p></form><p>{_LONG}</p></main><footer>Imprint</footer>",
    f"<article data-main><form data-other><p>Name</p><p>Mail</p></form><p>{_SHORT}</p><aside data-other><p>{_SHORT}</p><p>No</p></aside></article>",
    f"<main data-main><nav data-other><p>{_SHORT}</p></nav><h1>Yes</h1><p>{_SHORT}</p><footer data-other><p>{_SHORT}</p></footer></main>",
    f"<div class='content' data-main><p>{_SHORT}</p><div class='ad' data-other><p>{_SHORT}</p><p>No</p></div><p>{_SHORT}</p></div>",
    f"<article data-main><p>{_LONG}</p><div class='comments' data-other><div><p>{_SHORT}</p><p>{_REPLY}</p></div></div></article>",
]
