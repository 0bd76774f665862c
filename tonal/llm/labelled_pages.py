"""Small invented web pages whose elements are labelled by hand.

``data-main="1"`` marks an element as part of the article, ``data-main="0"``
as something beside it; the label holds for all elements inside as well,
until one has a label of its own.
"""

_SHORT = "The river rose again last night."
_PROSE = ("The river rose again last night, and the lower town woke to find its cellars full. By noon most streets "
          "were dry. Nobody was hurt, the mayor said, but the bridge will stay closed until it has been inspected.")
_LINKS = '<ul><li><a href="/a">World</a></li><li><a href="/b">Sport</a></li><li><a href="/c">Music</a></li></ul>'

#: Elements and names (class, id or role) that pages give to what stands beside an article.
BESIDE = """nav aside footer header form menu .ad .ads .advert .advertisement .sponsored .promo .banner .sidebar .widget
.related .recommended .header .footer .nav .navigation .navbar .menu .breadcrumb .toolbar .cookie .consent .notice .alert
.popup .modal .dialog .comment .comments .discussion .reply .disqus .newsletter .subscribe .signup .login .search .share
.social .copyright .legal .contentinfo .complementary .pagination .tags""".split()
#: Those that pages give to the article itself.
INSIDE = "article main .article .main .content .post .entry .story .text .body".split()

_BESIDE_TEXTS = [f"<p>{_PROSE}</p>", _SHORT, _LINKS, f"<h3>More</h3><p>{_SHORT}</p>", f"{_PROSE} {_PROSE}",
                 f"<div><p>{_PROSE}</p><p>{_PROSE}</p></div>", "&copy; The Paper &middot; Contact",
                 '<a href="/">Home</a> <p>The Paper</p>']
_INSIDE_TEXTS = [
    f"<h1>{_SHORT}</h1><p>{_PROSE}</p><p>{_SHORT}</p><ul><li>{_SHORT}</li><li>Dry cellars</li></ul><p>{_PROSE}</p>",
    f"<header><h1>High water</h1></header><section><h2>The night</h2><p>{_PROSE}</p></section><blockquote>{_SHORT}</blockquote>",
    f"<h1>{_SHORT}</h1><p>{_SHORT}</p>",
    "<p>River levels on Monday</p>",
    f"<h2>High water</h2><div>{_PROSE}</div><table><tr><td>Monday</td><td>2.1 m</td></tr></table><pre>level = 2.1</pre>",
    f"<p>{_PROSE}</p><figure><figcaption>The old bridge on Monday.</figcaption></figure><ol><li>{_PROSE}</li></ol>",
]


def _element(kind: str, text: str, main: int, around: str = "div") -> str:
    tag, name = (around, f' class="{kind[1:]}"') if kind[0] == "." else (kind, "")
    return f'<{tag}{name} data-main="{main}">{text}</{tag}>'


def _page(number: int) -> str:
    """One article with something inside it that doesn't belong, and two elements beside it."""
    extra = [_element(BESIDE[(number * k + k) % len(BESIDE)], _BESIDE_TEXTS[(number + k) % len(_BESIDE_TEXTS)], 0,
                      ("div", "section")[(number // 2 + k) % 2]) for k in (1, 3, 7)]
    text = _INSIDE_TEXTS[number % len(_INSIDE_TEXTS)] + extra[1]
    return f"<body>{extra[0]}{_element(INSIDE[number % len(INSIDE)], text, 1)}{extra[2]}</body>"


def _plain_page(number: int) -> str:
    """An article of few or many paragraphs, long or short, in elements without telling names."""
    text = "".join(f"<p>{(_PROSE, _SHORT)[(number + k * number) % 2]}</p>" for k in range((1, 2, 3, 5, 9, 40)[number % 6]))
    beside = [f'<div data-main="0">{x}</div>' for x in (_LINKS, '<a href="/">Home</a>', "&copy; The Paper &middot; Contact")]
    return f'<body>{beside[number % 3]}<div data-main="1"><div>{text}</div></div>{beside[(number + 1) % 3]}</body>'


PAGES = [_page(number) for number in range(6 * len(BESIDE))] + [_plain_page(number) for number in range(2 * len(BESIDE))]
