"""Made-up web pages for training, with the main content marked by ``data-main``.

``data-main="1"`` starts main content and ``data-main="0"`` ends it for the
subtree below; elements without the attribute follow their parent.  The texts
are invented; only their places, lengths and links matter.
"""

_LONG = (
    "The river had risen for three days before anyone in the village thought of moving the boats, and by then "
    "the lower road was already under water. People carried what they could up the hill and waited. "
)
_SHORT = "Nobody was hurt, and the bridge held."
_LINKS = "".join(f'<li><a href="/{w}">{w}</a></li>' for w in ("Home", "News", "Sport", "Weather", "Contact"))

_WRITTEN = (
    f"""<html><head><title>River</title><style>p{{}}</style></head><body><nav><ul>{_LINKS}</ul></nav>
    <div class="ad">Buy two boats and pay for one.</div>
    <article data-main="1"><h1>The river rises</h1><p>{_LONG}</p><p>{_SHORT}</p><p>{_LONG * 3}</p></article>
    <aside class="sidebar"><h3>Most read</h3><ul>{_LINKS}</ul></aside>
    <footer>&copy; River Post. All rights reserved.</footer></body></html>""",
    f"""<html><body><header class="site-header"><div class="logo">River Post</div><p>News from the valley</p></header>
    <div class="cookie-notice"><p>We use cookies to make this site better for you.</p><button>Accept</button></div>
    <main><article data-main="1"><header><h1>After the flood</h1></header><p>{_LONG * 2}</p>
    <div class="advert" data-main="0"><p>Dry clothes at half price, only this week in our shop.</p></div>
    <h2>What comes next</h2><p>{_SHORT}</p><ul><li>Clear the road.</li><li>Check the wells.</li></ul></article>
    <section id="comments" class="comments"><h3>Comments</h3><div class="comment"><p>{_LONG}</p></div>
    <div class="comment"><p>I was there too. {_SHORT}</p></div>
    <form><label>Name</label><textarea></textarea><button>Send</button></form></section></main>
    <footer><p>Imprint and contact</p></footer></body></html>""",
    f"""<html><body><div id="header"><h1>Valley blog</h1></div><div id="menu"><ul>{_LINKS}</ul></div>
    <div id="content" class="post" data-main="1"><h2>A dry summer</h2><p>{_LONG}</p><blockquote>{_SHORT}</blockquote>
    <p>{_LONG * 2}</p><div class="share" data-main="0"><a href="#">Share</a> <a href="#">Print</a></div></div>
    <div id="sidebar"><p>About the author: lives by the river and writes on Sundays.</p><ul>{_LINKS}</ul></div>
    <div id="footer"><p>Powered by patience.</p></div></body></html>""",
    f"""<html><body><nav class="breadcrumb"><a href="/">Home</a> <a href="/a">Archive</a></nav>
    <div role="banner" class="banner">Subscribe now and read everything.</div>
    <div class="article-body" data-main="1"><h1>Short note</h1><p>{_SHORT}</p></div>
    <div class="related"><h3>Related</h3><ul>{_LINKS}</ul></div>
    <div class="newsletter"><form><p>Get our letter every week.</p><input><button>Sign up</button></form></div>
    <footer class="site-footer">&copy; Valley &middot; {_SHORT}</footer></body></html>""",
    f"""<html><body><nav><ul>{_LINKS}</ul></nav><article data-main="1"><h1>Minutes of the meeting</h1>
    <p><b>{_SHORT}</b><br></p><p>{_SHORT}</p><table><tr><td>Present</td><td>Nine</td></tr></table><pre>{_SHORT}</pre>
    <figure><figcaption>The hall before the meeting.</figcaption></figure><p>{_LONG * 4}</p>
    <aside data-main="0" class="promo"><p>More from our shop: boots, ropes and lamps.</p></aside></article>
    <div class="ads sponsored"><p>{_SHORT} Buy a lamp.</p></div>
    <div class="popup notice"><p>You have two free articles left.</p></div><footer>{_SHORT}</footer></body></html>""",
    f"""<html><body><div class="wrapper"><div class="navigation"><ul>{_LINKS}</ul></div>
    <div class="entry-content" data-main="1"><h1>On walls</h1><p>{_LONG}</p><p>{_LONG}</p><ol><li>{_SHORT}</li><li>{_SHORT}</li></ol>
    <p>See <a href="/x">the plan</a> for more. {_SHORT}</p></div>
    <div class="disqus comment-list"><ul><li><p>{_SHORT}</p></li><li><p>{_LONG}</p></li></ul></div>
    <div class="alert warning"><p>This site is read only tonight.</p></div></div><footer>{_SHORT}</footer></body></html>""",
    f"""<html><body><header><nav><ul>{_LINKS}</ul></nav></header><main data-main="1"><h1>Seeds</h1><p>{_LONG * 2}</p>
    <section><h2>Sowing</h2><p>{_SHORT}</p><p>{_LONG}</p></section><section><h2>Harvest</h2><p>{_LONG}</p></section></main>
    <aside><p>{_LONG}</p></aside><div class="ad">{_SHORT}</div><footer><p>{_LONG}</p></footer></body></html>""",
)

# Class names that pages commonly give to main content, and to what surrounds it.
MAIN_NAMES = "content article post entry story text body main-content post-body entry-content article-text story-body".split()
OTHER_NAMES = (
    "menu nav navbar navigation topbar header masthead breadcrumb sidebar widget related recommended share social tags "
    "newsletter subscribe signup login cookie consent notice alert popup modal banner promo ad ads advert advertisement "
    "sponsored footer copyright legal meta author-bio pagination comments comment reply respond discussion search form"
).split()


def _page(k: int, name: str) -> str:
    """A page with the named element before, inside or after its main content; tags, nesting and lengths vary with ``k``."""
    text = (_SHORT, _LONG, _LONG * 9)
    tag = ("div", "section", "div", "aside", "ul")[k % 5]
    inner = f"<li>{text[k % 3]}</li>" if tag == "ul" else f"<p>{text[k % 3]}</p>"
    inner = f"<h{1 + k % 3}>{_SHORT}</h{1 + k % 3}>{inner}" if k % 2 and tag != "ul" else inner
    other = f'<{tag} class="{name}" data-main="0">{inner}</{tag}>'
    before, inside, after = (other if k // 3 % 3 == place else "" for place in range(3))
    holder = ("article", f'div class="{MAIN_NAMES[k % len(MAIN_NAMES)]}"', "main", "article")[k % 4]
    body = (f"<p>{text[k % 3]}</p>{inside}", f"{inside}<p>{text[k // 2 % 3]}</p><ul><li>{_SHORT}</li></ul>")[k // 4 % 2]
    main = f'<{holder} data-main="1"><h{1 + k % 2}>{_SHORT}</h{1 + k % 2}>{body}</{holder.split()[0]}>'
    page = f"{before}{main}{after}"
    if k % 3 == 1:
        page = f'<div id="{("main", "page", "wrapper", "container")[k // 3 % 4]}">{page}</div>'
    if k % 5 == 4:
        return page
    top = f"<header><h1>{_SHORT}</h1></header>" if k % 3 == 0 else ""
    return f"<html><body>{top}<nav><ul>{_LINKS}</ul></nav>{page}<footer><p>{text[k // 5 % 3]}</p></footer></body></html>"


def _plain_page(k: int, name: str = "") -> str:
    """A page whose main content has no telling tag or name.

    Lengths and links set it apart; with ``name``, so do named elements inside and around it.
    """
    text = (_SHORT, _LONG, _LONG * 4)
    body = "".join(f"<p>{text[(k + j) % 3]}</p>" for j in range(1 + k % 4))
    body += (f"<ul><li>{_SHORT}</li><li>{_SHORT}</li></ul>", "", f"<h2>{_SHORT}</h2><p>{_LONG}</p>")[k // 2 % 3]
    body = f"<h{1 + k % 2}>{_SHORT}</h{1 + k % 2}>{body}" if k % 5 else body
    links = (f"<ul>{_LINKS}</ul>", f"<div>{_LINKS.replace('li>', 'b>')}</div>", "")[k % 3]
    if name:
        other = f'<div class="{name}" data-main="0"><p>{text[k // 3 % 3]}</p></div>'
        end = f'<div id="{("footer", "comments", "sidebar", "copyright")[k % 4]}">{text[k // 2 % 3]}</div>'
        inside, before, after = (other if k // 4 % 3 == place else "" for place in range(3))
        return f'<body>{before}<div data-main="1">{body}{inside}<p>{_LONG}</p></div>{after}{end}</body>'
    if k % 4 == 0:
        return f'<html><body data-main="1">{body}</body></html>'
    if k % 4 == 1:
        return f'<table><tr><td>{links}</td><td data-main="1">{body}</td></tr></table>'
    wrapped = f'<div data-main="1">{body}</div>'
    return f"<html><body>{links}{f'<div>{wrapped}</div>' if k % 8 > 3 else wrapped}{links if k % 2 else ''}</body></html>"


def _inline_page(k: int, name: str) -> str:
    """A page with an advert, notice or the like in an inline element or dialog inside the main content."""
    tag = ("span", "ins", "dialog", "a")[k % 4]
    other = f'<{tag} class="{name}" data-main="0">{(_SHORT, _LONG)[k % 2]}</{tag}>'
    marked = f'<span class="{("highlight", "dropcap", "name", "quote")[k % 4]}">{_SHORT}</span>'
    inner = f"<p>{_LONG}{other}{marked}</p>" if k % 3 and tag != "dialog" else f"<p>{_LONG}{marked}</p>{other}<p>{_SHORT}</p>"
    return f'<html><body><nav><ul>{_LINKS}</ul></nav><article data-main="1"><h1>{_SHORT}</h1>{inner}</article></body></html>'


def _divided_page(k: int) -> str:
    """A page whose main content is itself divided by sections, tables, a header or plain wrappers."""
    text = (_SHORT, _LONG, _LONG * 4)[k % 3]
    parts = (
        f"<header><h1>{_SHORT}</h1><p>{text}</p></header>",
        f"<section><h2>{_SHORT}</h2><p>{text}</p></section>",
        f"<table><tbody><tr><th>Place</th><td>{_SHORT}</td></tr><tr><td>Date</td><td>Nine</td></tr></tbody></table>",
        f"<div><p>{text}</p><p>{_SHORT}</p></div>",
        f"<details><summary>{_SHORT}</summary><p>{text}</p></details>",
    )
    body = f"{parts[k % 5]}{parts[(k // 5 + k + 1) % 5]}"
    body = f"<h1>{_SHORT}</h1><p>{_LONG}</p>{body}<p>{text}</p>" if k % 4 > 1 else f"{parts[0]}{body}"
    holder = ("article", "main", f'div class="{MAIN_NAMES[k % len(MAIN_NAMES)]}"')[k // 2 % 3]
    main = f'<{holder} data-main="1">{body}</{holder.split()[0]}>'
    return f"<html><body><header><p>{_SHORT}</p></header><nav><ul>{_LINKS}</ul></nav>{main}<footer>{_SHORT}</footer></body></html>"


# Pages that hold no main content.
_EMPTY = tuple(
    f"<html><body>{top}<nav><ul>{_LINKS}</ul></nav>{middle}<footer>{end}</footer></body></html>"
    for top in ("", f"<header><p>{_SHORT}</p></header>")
    for middle in ("", f"<aside><p>{_SHORT}</p></aside>", f'<div class="comments"><p>{_LONG}</p></div>')
    for end in ("Imprint", f"<p>{_SHORT}</p>")
)

PAGES = (
    *_WRITTEN,
    *_EMPTY,
    *(_page(k, name) for k, name in enumerate(OTHER_NAMES * 3)),
    *(_divided_page(k) for k in range(60)),
    *(_plain_page(k) for k in range(48)),
    *(_plain_page(k, name) for k, name in enumerate(OTHER_NAMES)),
    *(_inline_page(k, name) for k, name in enumerate((*OTHER_NAMES, "adsbygoogle", "adslot", "sponsor"))),
)
