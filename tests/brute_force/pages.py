"""Extract text, metadata, descriptions, keywords and languages from a single page."""

import math
import re
from collections import Counter
from html import unescape

from tests.brute_force import urls
from tests.brute_force.dom import blocks, jsonld, parse
from tests.brute_force.values import STOP_WORDS


def normalize_whitespace(text):
    return " ".join((text or "").split())


def first(values):
    return next(
        (
            normalize_whitespace(value)
            for value in values
            if normalize_whitespace(value)
        ),
        None,
    )


def distinct(values):
    return list(dict.fromkeys(values))


def as_list(value):
    return value if isinstance(value, list) else [value]


def hrefs(html):
    return [a.get("href") for a in parse(html).find("a") if a.get("href") is not None]


def html_lang(html):
    return next((element.get("lang") for element in parse(html).find("html")), None)


def get_content_attrs(html, *tags, **attrs):
    return [element.get("content") for element in parse(html).find(*tags, **attrs)]


def get_first_content_attr(html, **attrs):
    return next(iter(get_content_attrs(html, "meta", **attrs)), None)


def body_text(html):
    return " ".join(block.text for block in blocks(html))


def _in_scope(block):
    return any(
        element.tag in ("article", "main", "section")
        or element.tag == "div"
        and re.search("content|post|article", (element.get("class") or "").lower())
        for element in block.ancestors
    )


def _get_non_boilerplate_blocks(html):
    boilerplate_tags = {"header", "footer", "nav", "form"}
    return [
        b
        for b in blocks(html)
        if not boilerplate_tags & {element.tag for element in b.ancestors}
    ]


def scoped_blocks(html):
    return [
        block.text for block in _get_non_boilerplate_blocks(html) if _in_scope(block)
    ]


def scoped_main_content(html):
    def is_table_or_comment(element):
        names = [element.get("id") or "", *(element.get("class") or "").split()]
        return element.tag == "table" or {"comment", "comments"} & {
            n.lower() for n in names
        }

    candidates = [
        b
        for b in _get_non_boilerplate_blocks(html)
        if not any(map(is_table_or_comment, b.ancestors))
    ]
    in_scope_blocks = [block for block in candidates if _in_scope(block)]
    prose_blocks = [
        b for b in candidates if 3 * b.link_chars <= len(b.text.replace(" ", ""))
    ]
    return "\n".join(block.text for block in in_scope_blocks or prose_blocks), bool(
        in_scope_blocks
    )


def main_content(html):
    return scoped_main_content(html)[0]


def outcome(url, html):
    if not urls.is_web(url):
        return 422, "bad_url"
    if not html:
        return 422, "empty_html"
    if "<" not in html:
        return 204, "not_html"
    if len(html) > 1_000_000:
        return 400, "too_large"
    if len(main_content(html)) < 50:
        return 204, "too_short"
    return 200, None


def metadata(html):
    page = parse(html)

    def get_by_name(*names):
        return [
            value
            for name in names
            for value in get_content_attrs(html, "meta", name=name)
        ]

    def get_texts(*tags, **attrs):
        return [element.text() for element in page.find(*tags, **attrs)]

    def get_by_itemprop(name):
        return get_content_attrs(html, "meta", itemprop=name) + get_content_attrs(
            html, itemprop=name
        )

    def get_by_property(name):
        return get_content_attrs(html, "meta", property=name)

    time_elements = page.find("time", itemprop="datePublished") + page.find("time")
    return {
        "canonical": first(
            link.get("href") for link in page.find("link", rel="canonical")
        ),
        "title": first(
            get_by_property("og:title")
            + get_texts("title")
            + get_by_name("title")
            + get_texts("h1")
        ),
        "description": first(
            get_by_property("og:description")
            + get_by_name("description", "Description")
        ),
        "keywords": first(get_by_name("keywords", "Keywords")),
        "author": first(
            get_by_name("author", "Author")
            + get_content_attrs(html, itemprop="author")
            + get_texts(itemprop="author")
        ),
        "published_date": first(
            get_by_property("article:published_time")
            + get_by_itemprop("datePublished")
            + get_by_name("pubdate")
            + [element.get("datetime") for element in time_elements]
            + get_by_name("publishedDate")
        ),
        "last_modified": first(
            get_by_property("og:updated_time")
            + get_by_itemprop("dateModified")
            + get_content_attrs(html, "meta", **{"http-equiv": "last-modified"})
            + get_by_name("last-modified")
        ),
    }


def declared_description(html):
    candidates = []
    for attribute, value, source in [
        ("name", "description", "description"),
        ("property", "og:description", "og:description"),
        ("name", "twitter:description", "twitter:description"),
        ("itemprop", "description", "itemprop"),
    ]:
        for meta in parse(html).find("meta", **{attribute: value})[:1]:
            candidates.append((meta.get("content") or meta.get("value"), source))
    candidates += [
        (item.get("description") or item.get("desc"), "jsonld") for item in jsonld(html)
    ]
    for text, source in candidates:
        if isinstance(text, str) and normalize_whitespace(unescape(text)):
            return normalize_whitespace(unescape(text)), source
    return None, None


def own_description(html):
    if description := normalize_whitespace(
        unescape(metadata(html)["description"] or "")
    ):
        return description, "main_content"
    fallback = declared_description(html)[0]
    return fallback, fallback and "meta"


def snippet(text):
    normalized = normalize_whitespace(text)
    if len(normalized) <= 160:
        return normalized
    prefix = normalized[:160]
    end_index = next((prefix.rfind(sep) for sep in (". ", " ") if sep in prefix), 160)
    return prefix[:end_index].rstrip() + "…"


def sentences(text):
    segments = re.split(r"\n|(?<=。)|(?<=[.!?])(?=\s)", text or "")
    return [segment for segment in segments if segment.strip()]


def _normalize_phrases(phrases):
    normalized = [re.sub("[-_]+", " ", phrase).strip().lower() for phrase in phrases]
    return distinct(phrase for phrase in normalized if 2 <= len(phrase) <= 100)


def _replace_punctuation(phrase, replacement):
    return "".join(
        c if c.isalnum() or c.isspace() or c in "-_" else replacement for c in phrase
    )


def clean_keywords(raw_values):
    parts = [part for raw in raw_values for part in re.split("[,;|\n\t•]", raw)]
    phrases = _normalize_phrases(_replace_punctuation(part, " ") for part in parts)
    return [phrase for phrase in phrases if phrase not in STOP_WORDS]


def clean_reply(reply):
    stripped_reply = re.sub(r"\A(\d+[.):-]|-+|[•·])", "", (reply or "").strip())
    parts = [
        re.sub(r"\A[\d.):•-]+", "", part.strip())
        for part in re.split("[,;\n]", stripped_reply)
    ]
    return _normalize_phrases(_replace_punctuation(part, "") for part in parts)[:12]


def meta_keywords(html):
    keywords = []
    for meta in parse(html).find("meta"):
        if any(
            "keyword" in (meta.get(a) or "").lower()
            for a in ("name", "property", "itemprop")
        ):
            keywords += clean_keywords([meta.get("content") or meta.get("value") or ""])
    return keywords[:20]


def jsonld_keywords(html):
    subjects = []
    for item in jsonld(html):
        values = [value for key, value in item.items() if "keyword" in key.lower()]
        if not isinstance(item.get("about"), dict):
            values.append(item.get("about"))
        subjects += [subject for value in values for subject in as_list(value)]
    names = [s.get("name") if isinstance(s, dict) else s for s in subjects]
    return clean_keywords([name for name in names if isinstance(name, str)])[:20]


def top_terms(texts):
    """Return the top 12 terms by TF-IDF score for each text in the corpus."""
    tokenized_texts = [
        [word.lower() for word in re.findall(r"[^\W_]+", text[:6000])] for text in texts
    ]
    term_freqs = [
        Counter(
            word for word in words if 2 <= len(word) <= 100 and word not in STOP_WORDS
        )
        for words in tokenized_texts
    ]
    doc_freqs = Counter(term for tf in term_freqs for term in tf)
    idf = {term: math.log((len(texts) + 1) / n) for term, n in doc_freqs.items()}
    return [sorted(tf, key=lambda t: (-tf[t] * idf[t], t))[:12] for tf in term_freqs]


def declared_languages(html):
    """Map each declared language code to its first source, in order of discovery."""
    tags = [
        (html_lang(html), "html_lang"),
        (get_first_content_attr(html, property="og:locale"), "og:locale"),
        (get_first_content_attr(html, name="twitter:language"), "twitter:language"),
    ]
    for item in jsonld(html):
        for key, value in item.items():
            if key.lower() in ("inlanguage", "language"):
                tags += [(tag, "jsonld") for tag in as_list(value)]
    sources = {}
    for tag, source in tags:
        primary_subtag = (
            re.split("[-_]", tag.strip())[0] if isinstance(tag, str) else ""
        )
        if len(primary_subtag) >= 2 and primary_subtag.isalpha():
            sources.setdefault(primary_subtag[:2].capitalize(), source)
    return sources
