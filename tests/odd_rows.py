"""Edge-case input rows for the job tests.

All data is synthetic, including hosts, people, addresses, numbers and malformed text.
"""

from itertools import count

from tests.tables import at

SITE = "https://odd.example"
PROSE = "The harbour ferry leaves at dawn. It carries bread and letters to the island."
RENDERED_PROSE = (
    "A browser ran the scripts of this page. Only then did this long paragraph appear."
)

_ids = count(900_000_001)


def page(body: str = "", head: str = "", html_tag: str = "<html>") -> str:
    """Build an HTML page with enough text to pass validation."""
    return f"<!DOCTYPE html>{html_tag}<head>{head}</head><body><p>{PROSE}</p>{body}</body></html>"


def jsonld(*blocks: str) -> str:
    return "".join(
        f'<script type="application/ld+json">{block}</script>' for block in blocks
    )


def make_request(html, url=f"{SITE}/request", seconds=0, **columns) -> dict:
    base_row = dict(
        request_id=next(_ids), url=url, html_content=html, received_at=at(seconds)
    )
    return base_row | columns


def response(url, body=None, code=200, seconds=10, depth=0, metadata=None) -> dict:
    """Build a response row, wrapping string metadata values in single-element lists."""
    return dict(
        fetch_id=next(_ids),
        url=url,
        status_code=code,
        content=body.encode() if isinstance(body, str) else body,
        metadata=metadata
        and [(k, [v] if isinstance(v, str) else v) for k, v in metadata.items()],
        depth=depth,
        fetched_at=at(seconds),
    )


def make_redirect(url, location, **options) -> dict:
    return response(url, code=301, metadata={"Location": location}, **options)


def sitemap(url, xml, **options) -> dict:
    return response(url, xml, metadata={"isSitemap": "true"}, **options)


def urlset(*urls: str) -> str:
    return f"<urlset>{''.join(f'<url><loc>{url}</loc></url>' for url in urls)}</urlset>"


def make_sitemap_index(*urls: str) -> str:
    entries = "".join(f"<sitemap><loc>{url}</loc></sitemap>" for url in urls)
    return f"<sitemapindex>{entries}</sitemapindex>"


def queued(url, status="NEW", seconds=None, depth=0) -> dict:
    next_fetch_date = None if seconds is None else at(seconds)
    return dict(url=url, status=status, nextfetchdate=next_fetch_date, depth=depth)


def make_event(url, status, seconds, **columns) -> dict:
    base_row = dict(
        seq=next(_ids), url=url, status=status, stage="fetch", event_ts=at(seconds)
    )
    return base_row | columns


def claim(url, **seconds_by_kind) -> list[dict]:
    claim_id = next(_ids)
    return [
        dict(claim_id=claim_id, url=url, kind=kind, logged_at=at(seconds))
        for kind, seconds in seconds_by_kind.items()
    ]


def make_rendering(url, html, millis=1) -> dict:
    return dict(url=url, html_content=html, fetch_metadata="{}", timestamp_ms=millis)


def robots(host, body) -> dict:
    return dict(host=host, body=body, fetched_at=at(0))


URLS = [
    "\u3000\t",
    "not a url",
    "http://",
    "http://user@",
    "http://a b.example/",
    "http://odd.example:port/",
    "ftp://odd.example/private",
    "HTTPS://Odd.EXAMPLE:443#top",
    "http://odd.example:443/A?b=2&a=1",
    "http://Me:x@y@odd.example:80?",
    "http://[2001:DB8::1]:8080/a",
    "http://192.0.2.77:/a",
    "https://a.b.co.uk/x y",
    "https://co.uk/",
    "https://localhost",
    f"{SITE}/a/b/a/B/a",
    f"{SITE}/a/ab/a/abc?x=/a/a",
    f"{SITE}/trailing.png\n",
    f"{SITE}//a///b;JSessionId=1;v=2/c;_bv_sid=?utm_source=x&&z=1&SID=3&a=2&UTM_TERM=k&sid#f",
    f"{SITE}/a/b;v=2/c?UTM_TERM=k&a=2&sid&z=1",
    f"{SITE}/\U0001f600?～=1&\U0001f600=2",
    f"{SITE}/" + "é" * (2048 - len(SITE) - 1),
    f"{SITE}/" + "é" * (2048 - len(SITE)),
    *[
        f"{SITE}/{path}"
        for path in ("private/x", "private/open", "tie", "doc.pdf", "doc.pdf?x")
    ],
    *[
        f"{SITE}/{path}"
        for path in ("a$b", "shop/1/cart/2", "shop/cart", "list?", "early")
    ],
    "https://general.example/x",
    "https://empty-group.example/x",
]

ROBOTS = [
    robots(
        "odd.example",
        "\ufeffDisallow: /early\rUser-agent: other\r\nSitemap: /relative.xml\n\n"
        "user-AGENT : ExampleBot # us\nDisallow: /private\nAllow:/private/open\n"
        "Crawl-delay: soon\nCrawl-delay: 0.0000015\nUser-agent: *\nDisallow: /\n"
        "User-agent: examplebot\nAllow: /tie\nDisallow: /tie\nDisallow: /*.pdf$\nDisallow:\n"
        "Disallow: /a$b\nDisallow: /shop/**/cart\nDisallow: /list?$\nCrawl-delay: 99\n"
        f"\u00a0SITEMAP\t: {SITE}/index.xml # all\nSitemap: {SITE}/index.xml",
    ),
    robots(
        "general.example",
        "User-agent: examplebot-news\nAllow: /\nUser-agent: *\nDisallow: *",
    ),
    robots("empty-group.example", "User-agent: *\nDisallow: /\nUser-agent: examplebot"),
    robots("no-file.example", None),
]

PAGES = [
    None,
    "",
    " \n",
    "tagless\u00a0text &amp; more",
    f"<noscript><p>{PROSE}</p></noscript><div>Loading</div>",
    f"<p>{'x' * 49}",
    f"<p>{'\U0001f600' * 50}",
    page("<p>cut off in a t<a href='/nowhere"),
    page("<!-- never closed <p>hidden"),
    page(
        "<dl><dt>One<dd>Two<dt>Three</dl>after</p>more<br>words<b>gl</b>ued<pre> a\r\n b</pre>"
    ),
    page(
        "<div><a href=/a>link text only</a></div><div><a href=' /b '>ab</a>cdef</div>"
    ),
    page(
        "<nav><article>menu</article></nav><DIV CLASS='x MainContent'>kept<form>no</form>"
        f"<section>{PROSE}<table><tr><td>cell<td>other</table></section>"
        "<ul class='big\tCOMMENTS'><li>reader</ul><span class=comment>inline</span></DIV>"
    ),
    page(
        "<h1> </h1><h1>Second <i>head</i>ing</h1>"
        "<span itemprop=author content=' '>A <b>B</b></span>"
        "<time datetime=later></time><time itemprop=datePublished datetime=' 2020\n01 '></time>",
        "<title> </title><meta name=Description content='&amp;lt;b&amp;gt; &amp;#x1F600;&amp;copy'>"
        "<meta name=description content='' value='By value'><meta name=description content=Second>"
        "<link rel=Canonical href=/no><link rel=canonical href><link rel=canonical href=' /yes'>"
        "<meta http-equiv=last-modified content=yesterday>",
    ),
    page(
        head="<meta name=KEYWORDS property=keywords content='Big-Data; the, C++, big_data|Über'>"
        "<meta itemprop=newsKeyword value='über•a . b\tx'>"
        "<meta property=og:locale content=pt-BR><meta name=twitter:language content=x-default>"
        "<meta property=og:description content='&amp;nbsp;'>",
        html_tag="<html lang=' ger_AT '>",
    ),
    page(
        head=jsonld(
            '{"a": 1,}',
            '{"a": 1} junk',
            '"text"',
            '[1, "{}", {"@type": ["x"], "desc": "Old", "desc": " New &amp; short "}, [{}], {}]',
            '{"about": {"name": "zz"}, "Keywords": ["aa", {"name": "BB"}, 7, {"name": 8}, ["cc"]],'
            ' "keyword": {"name": "dd"}, "LANGUAGE": ["fr-CA", 3, "e1"], "inLanguage": "fr"}',
            '{"about": ["ee", {"name": "ff"}], "@graph": [{"keywords": "hidden"}]}',
        )
    ),
    page(
        head=jsonld(
            '{"address": "a string", "Address": {"addressCountry": "fr"}, "telephone": 5550100}',
            '{"@type": "postalADDRESS", "streetAddress": " 1  Elm Way", "postalCode": 12345,'
            ' "addressRegion": true, "addressLocality": "", "addressCountry": {"name": "DE"},'
            ' "address": {"addressCountry": "", "country": " de "}, "telephone": "",'
            ' "phone": " 030 555 0100 ext. 12", "faxNumber": "+49 (0)30 555 0101",'
            ' "contactPoint": [{"phone": "none"}, "x", {"faxNumber": "+1 202 555 0102"}]}',
        )
    ),
    page(
        "<address>12 Elm Road,<br>Springfield; IL 62704\n<b> USA </b></address><address> </address>"
        "<div><p>1600 ELM  Street, Springfield, 62704</p></div><p>1600 Elm Street, Springfield,"
        " 62704<li>at No. seven here<li>at No.7 here<li>1234 5678 90 a<p>۱۲۳ خیابان بهار</p>"
        "<p>Telefax:\u00a0+44 20 7946 0000, phone ۰۲۱ ۵۵۵۰ ۱۰۰۰ on 2024-01-15</p>"
        "<a href='MAILTO: Info@example.org ?subject=x'>a@example.org1b@example.org</a>"
        "<a href=' TEL:+999 1'>call</a><a href='mailto:?x'>none</a>"
        "<a href=' /go?to=https://t.example/a&amp;or=HTTP://WWW.XING.example/b'>share</a>"
    ),
]

RESPONSES = [
    *[response(f"{SITE}/page/{n}", html) for n, html in enumerate(PAGES)],
    response(
        f"{SITE}/nul",
        page("<p>a\0b"),
        metadata={"Content-Type": " ", "title": " Hinted "},
    ),
    response(f"{SITE}/bad-utf8", page("<p>").encode() + b"\xe2\x82 \xed\xa0\x80\xff"),
    response(
        f"{SITE}/latin",
        page("<p>café €").encode("cp1252"),
        metadata={
            "charset": [],
            "Content-Encoding": "gzip",
            "Content-Type": "text/html; CHARSET= Windows-1252 ",
            "parse.keywords": [None, "kept"],
            "languages": [],
            "company_id": " ",
            "fetch.loadingTime": "12\n",
        },
    ),
    response(
        f"{SITE}/quoted",
        b"<p>\xe9",
        metadata={"Content-Type": 'x/xml; charset="US-ASCII"'},
    ),
    response(f"{SITE}/file", page(), metadata={"http.content.type": "application/pdf"}),
    response(
        "not a url", page("<a href=/x>x</a><a href=https://odd.example/abs>y</a>")
    ),
    response(
        f"{SITE}/",
        page(
            "".join(
                f"<a href='{href}'>x</a>"
                for href in (
                    "",
                    "#f",
                    "?q",
                    ".",
                    "../../g",
                    "g/./h/../i?x=/../#f",
                    "//cdn.example",
                )
            )
            + "<a href=JavaScript:go()>x</a><a href=/hop/0>x</a><a href=/private/x>x</a>",
            "<base target=_top><base href='b/c/d;p?q'>",
        ),
    ),
    response(
        f"{SITE}/many", page("".join(f"<a href=/{n // 2}>x</a>" for n in range(500)))
    ),
    response(f"{SITE}/twice", page("<h1>Old</h1>"), seconds=10),
    response(f"{SITE}/twice", page("<h1>New</h1>"), seconds=10),
    response(f"{SITE}/twice", page("<h1>Late</h1>"), seconds=5),
    response(f"{SITE}/silent", code=None, depth=None),
    *[make_redirect(f"{SITE}/hop/{n}", f" {n + 1}#f ") for n in range(9)],
    response(f"{SITE}/hop/9", code=404),
    *[make_redirect(f"{SITE}/ring/{n}", f"/ring/{(n + 1) % 3}") for n in range(3)],
    make_redirect(f"{SITE}/into-ring", "ring/0"),
    make_redirect(f"{SITE}/self", "#top"),
    make_redirect(f"{SITE}/nowhere", " "),
    sitemap(
        f"{SITE}/index.xml", make_sitemap_index(f"{SITE}/index.xml", f"{SITE}/map.xml")
    ),
    sitemap(
        f"{SITE}/map.xml",
        '\ufeff<?xml version="1.0"?><!-- <x> --><urlset xmlns="urn:a" xmlns:image="urn:b">'
        f"<url><image:loc>{SITE}/no</image:loc><loc> {SITE}/a?b&amp;<![CDATA[c&]]>\n</loc>"
        f"<loc>{SITE}/second</loc><lastmod> </lastmod></url><url/>"
        f"<url><lastmod>1</lastmod><loc>{SITE}/twice</loc></url><url><loc>{SITE}/twice</loc></url>"
        f"<sitemap><loc>{SITE}/other.xml</loc></sitemap><url><loc>relative</loc></url>"
        "</urlset >\n<!-- end -->",
        seconds=20,
    ),
    sitemap(f"{SITE}/cut.xml", urlset(f"{SITE}/lost")[:-3]),
    sitemap(f"{SITE}/junk.xml", urlset(f"{SITE}/lost") + "junk"),
    sitemap(f"{SITE}/two-roots.xml", urlset(f"{SITE}/lost") * 2),
    sitemap(f"{SITE}/feed.xml", f"<feed><url><loc>{SITE}/lost</loc></url></feed>"),
    sitemap(f"{SITE}/empty.xml", "<urlset/>"),
    sitemap(f"{SITE}/null.xml", None),
    sitemap(f"{SITE}/deep.xml", urlset(f"{SITE}/too-deep"), depth=2),
]

_DUPLICATE_EVENT = make_event(f"{SITE}/tie", "ERROR", 5)
EVENTS = [
    *[
        make_event(url, "DISCOVERED", 1, source_url="http://www.odd.example/")
        for url in [None, *URLS]
    ],
    _DUPLICATE_EVENT,
    make_event(f"{SITE}/tie", "FETCHED", 5),
    make_event(f"{SITE}/tie", "REDIRECTION", -200_000),
    _DUPLICATE_EVENT,
    make_event(f"{SITE}/unknown", "REDIRECTION", 30, depth=2),
    make_event(f"{SITE}/unknown", "FETCH_ERROR", 29.999999, depth=1),
    *[
        make_event(
            f"{SITE}/busy", "DISCOVERED", seconds, depth=3, source_url=f"{SITE}/"
        )
        for seconds in (
            0,
            3599.999999,
            7199.999999,
            7199.999999,
            18_000,
            14_399,
            10_799.999998,
        )
    ],
]

CLAIM_LOG = [
    *claim(f"{SITE}/stuck/on-time", CLAIM=0, ACK=300),
    *claim(f"{SITE}/stuck/late", CLAIM=0, ACK=300.000001),
    *claim(f"{SITE}/stuck/tie", CLAIM=0, ACK=7, FAIL=7),
    *claim(f"{SITE}/stuck/early", CLAIM=10, FAIL=9, ACK=10),
    *claim(f"{SITE}/stuck/again", CLAIM=0, ACK=1) * 2,
    *claim(f"{SITE}/stuck/again", CLAIM=2, FAIL=3),
    *claim(f"{SITE}/stuck/orphan", ACK=4),
    *claim("not a url", CLAIM=90_000, ACK=90_001),
]

EDGE_CASE_ROWS = {
    "frontier": [
        *[queued(url) for url in URLS],
        *[
            queued(url, "FETCHING")
            for url in sorted({r["url"] for r in CLAIM_LOG} - set(URLS))
        ],
        *[
            queued(f"{SITE}/{p}", seconds=0)
            for p in ("", "twice", "map.xml", "self", "silent")
        ],
        queued(f"{SITE}/hop/0", "DISCOVERED", depth=None),
        queued(f"{SITE}/not-yet", seconds=0.000001),
        *[queued(f"{SITE}/status/{s}", s) for s in (None, "", "new", "a/b=c", "NULL")],
    ],
    "start_urls": [
        dict(line_id=next(_ids), line=line)
        for line in [
            None,
            " # https://comment.example/",
            "\u00a0https://seed.example/\r",
            "https://seed.example/",
            '{"depth": 4, "url": "https://seed.example/\\u00e9"}',
            '{"url": "https://junk.example/"} junk',
            "{'url': 'https://quotes.example/'}",
            '{"url": ["https://list.example/"]}',
            '{"url": " https://padded.example/"}',
            *URLS,
        ]
    ],
    "status_events": EVENTS,
    "claim_log": CLAIM_LOG,
    "responses": RESPONSES,
    "rendered_pages": [
        make_rendering(f"{SITE}/twice", "<p>Checking your browser"),
        make_rendering(
            f"{SITE}/twice", f"<title>Rendered</title><p>{RENDERED_PROSE}", millis=2
        ),
        make_rendering(f"{SITE}/file", f"<p>{RENDERED_PROSE}"),
        make_rendering(f"{SITE}/many", "<p>Checking your browser"),
        make_rendering(f"{SITE}/latin", ""),
    ],
    "extract_requests": [
        *[
            make_request(html, f"http://odd.co.UK/{n}", company_id="odd")
            for n, html in enumerate(PAGES)
        ],
        make_request(PAGES[-1], "https://odd.ir/", company_id="odd"),
        make_request(page(), None),
        make_request(
            page(),
            "HTTPS://odd.example:443/same#a",
            9,
            fetch_metadata='{"title": " Hint "}',
        ),
        make_request(page("<h1>Late</h1>"), f"{SITE}/same", 3, company_id=""),
        make_request(page(), f"{SITE}/number", fetch_metadata='{"title": 7}'),
        make_request(page(), f"{SITE}/broken", fetch_metadata='{"title": "Hint", "con'),
    ],
    "model_replies": [
        dict(request_id=-n, task="keywords", reply=reply, replied_at=at(0))
        for n, reply in [
            (1, None),
            (1, "1. Cloud, 2) R&D;\n 3D printing\n- 4. a_-b\n\n 5 x y"),
            (2, "· 12 one"),
            (3, " "),
        ]
    ],
    "search_index": [
        dict(
            url=f"{SITE}/twice", text="", keywords=[None, "a-b,The"], indexed_at=at(10)
        ),
        dict(url=f"{SITE}/nul", text="y" * 161, keywords=[], indexed_at=at(11)),
        dict(url=f"{SITE}/word", text="\U0001f600 " * 100, indexed_at=at(0)),
        dict(
            url=f"{SITE}/sentence",
            text="One .\u2003" + "x" * 153 + ". end",
            indexed_at=at(0),
        ),
    ],
    "robots_files": ROBOTS,
    "pages": [dict(page_id=next(_ids), url=URLS[7], html=html) for html in PAGES],
    "documents": [
        dict(doc_id=next(_ids), text=text, lang=lang)
        for text, lang in [
            (None, "en"),
            ("", None),
            ("12 34. ?!\n\n…", "de"),
            ("a", "fr"),
            ("一。二。\U00020000\U00020001\U00020002\U00020003。四。五", None),
            ("\U00020000\U00020001\U00020002\U00020003 snake_case x2", "es"),
        ]
    ],
}
