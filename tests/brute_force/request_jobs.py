"""Reference implementations of the jobs that read extraction requests, stored pages or plain text."""

import json
from collections import Counter, defaultdict
from functools import wraps

from tests.brute_force import contacts, pages, urls
from tests.brute_force.dom import blocks, parse


def per_request(rows_of):
    """Wrap an HTML-to-rows function as a job over all requests, prepending each row's request id."""

    @wraps(rows_of)
    def job(tables):
        requests = tables["extract_requests"]
        return [
            (r["request_id"], *row)
            for r in requests
            for row in rows_of(r["html_content"])
        ]

    return job


def numbered(rows):
    return [(pos, *row) for pos, row in enumerate(rows)]


def get_request_tuples(tables):
    return [
        (r["request_id"], r["url"], r["html_content"])
        for r in tables["extract_requests"]
    ]


def accepted(tables):
    """Return the requests that pass validation, oldest first."""
    requests = sorted(
        tables["extract_requests"], key=lambda r: (r["received_at"], r["request_id"])
    )
    return [r for r in requests if pages.outcome(r["url"], r["html_content"])[0] == 200]


def get_latest_replies(tables, task):
    replies = [reply for reply in tables["model_replies"] if reply["task"] == task]
    replies.sort(
        key=lambda r: (r["replied_at"], r["reply"] is not None, r["reply"] or "")
    )
    return {reply["request_id"]: reply["reply"] for reply in replies}


def resolve_title(request):
    try:
        fallback_title = json.loads(request["fetch_metadata"])["title"].strip()
    except (ValueError, TypeError, KeyError, AttributeError):
        fallback_title = None
    return pages.metadata(request["html_content"])["title"] or fallback_title or None


@per_request
def page_tags(html):
    page = parse(html)
    meta_attrs = ("name", "property", "itemprop", "http-equiv", "content", "value")
    yield (
        pages.html_lang(html),
        pages.first(title.text() for title in page.find("title")[:1]),
        [tuple(map(meta.get, meta_attrs)) for meta in page.find("meta")],
        [(link.get("rel"), link.get("href")) for link in page.find("link")],
        pages.hrefs(html),
    )


@per_request
def text_blocks(html):
    for pos, block in enumerate(blocks(html)):
        tags = ["body", *[element.tag for element in block.ancestors]]
        yield pos, tags[-1], tags, block.text, block.link_chars


@per_request
def body_text(html):
    text = pages.body_text(html)
    yield text, len(text.split()), len(text), len(html or "")


@per_request
def scoped_text(html):
    yield "\n".join(pages.scoped_blocks(html)), len(pages.scoped_blocks(html))


@per_request
def main_content(html):
    yield pages.scoped_main_content(html)


@per_request
def page_metadata(html):
    yield list(pages.metadata(html).values())[:5]


@per_request
def page_dates(html):
    yield list(pages.metadata(html).values())[5:]


@per_request
def declared_descriptions(html):
    yield pages.declared_description(html)


@per_request
def meta_keywords(html):
    yield [pages.meta_keywords(html)]


@per_request
def jsonld_keywords(html):
    yield [pages.jsonld_keywords(html)]


@per_request
def declared_languages(html):
    sources = pages.declared_languages(html)
    yield list(sources), list(sources.values())


@per_request
def extract_emails(html):
    return [[email] for email in contacts.emails(html)]


@per_request
def extract_social_links(html):
    return [
        (platform, link)
        for platform, links in contacts.social_links(html)
        for link in links
    ]


@per_request
def phone_candidates(html):
    return contacts.extract_phone_candidates(html)


@per_request
def jsonld_addresses(html):
    return numbered(contacts.jsonld_addresses(html))


@per_request
def tag_addresses(html):
    return numbered((a[0], a[1], a[3], a[5]) for a in contacts.tag_addresses(html))


@per_request
def text_addresses(html):
    return numbered((a[0], a[1], a[3], a[5]) for a in contacts.text_addresses(html))


@per_request
def merge_addresses(html):
    return numbered(contacts.extract_addresses(html))


def validate_requests(tables):
    return [
        (request_id, *pages.outcome(url, html))
        for request_id, url, html in get_request_tuples(tables)
    ]


def infer_countries(tables):
    return [
        (request_id, *contacts.country(url, html))
        for request_id, url, html in get_request_tuples(tables)
    ]


def normalize_phones(tables):
    for request_id, url, html in get_request_tuples(tables):
        yield from [
            (request_id, *pair)
            for pair in contacts.numbers(url, html, tables["dial_plans"])
        ]


def extract_contacts(tables):
    for request_id, url, html in get_request_tuples(tables):
        contact_fields = contacts.record(url, html, tables["dial_plans"])
        yield request_id, any(contact_fields), *[
            values or None for values in contact_fields
        ]


def company_contact_directory(tables):
    company_requests = [
        request for request in accepted(tables) if request["company_id"]
    ]
    occurrences = defaultdict(lambda: defaultdict(list))
    for request in {
        urls.document_id(r["company_id"], r["url"]): r for r in company_requests
    }.values():
        emails, phones, faxes, social_links, addresses = contacts.record(
            request["url"], request["html_content"], tables["dial_plans"]
        )
        values_by_kind = {
            "email": {email.lower() for email in emails},
            "phone": phones,
            "fax": faxes,
            "social": {link for _, links in social_links for link in links},
            "address": {
                pages.normalize_whitespace(address[-1]).lower() for address in addresses
            },
        }
        for kind, values in values_by_kind.items():
            for value in values:
                occurrences[request["company_id"], kind][value].append(
                    request["received_at"]
                )
    for group, timestamps in occurrences.items():
        for rank, value in enumerate(
            sorted(timestamps, key=lambda v: (-len(timestamps[v]), v)), start=1
        ):
            yield *group, value, len(timestamps[value]), max(timestamps[value]), rank


def clean_model_keywords(tables):
    replies = get_latest_replies(tables, "keywords")
    return [
        (request_id, pages.clean_reply(reply)) for request_id, reply in replies.items()
    ]


def resolve_keywords(tables):
    requests = accepted(tables)
    replies = get_latest_replies(tables, "keywords")
    terms_per_request = pages.top_terms(
        [pages.main_content(r["html_content"]) for r in requests]
    )
    for request, tfidf_terms in zip(requests, terms_per_request):
        request_id = request["request_id"]
        html = request["html_content"]
        tiers = [
            (pages.meta_keywords(html), "primary", "meta"),
            (pages.jsonld_keywords(html), "primary", "jsonld"),
            (pages.clean_reply(replies.get(request_id)), "generated", "model"),
            (tfidf_terms, "generated", "tfidf"),
        ]
        tier = next((tier for tier in tiers if tier[0]), (None, "none", "none"))
        yield request_id, *tier, len(tier[0] or [])


def stream_extract_documents(tables):
    keyed_requests = [
        (urls.document_id(r["company_id"], r["url"]), r) for r in accepted(tables)
    ]
    version_counts = Counter(doc_id for doc_id, _ in keyed_requests)
    for doc_id, request in dict(keyed_requests).items():
        content = pages.main_content(request["html_content"])
        yield (
            *(doc_id, request["request_id"], request["received_at"], request["url"]),
            request["company_id"] or request["url"],
            *(
                resolve_title(request),
                content,
                len(content.split()),
                version_counts[doc_id],
            ),
        )


def page_overview(tables):
    for page in tables["pages"]:
        url = page["url"]
        html = (page["html"] or "").replace("\0", "")[:900_000]
        text = pages.body_text(html)
        if urls.is_web(url) and "<" in html and len(text) >= 50:
            yield (
                *(page["page_id"], urls.document_id(None, url), urls.host(url)),
                pages.metadata(html)["title"],
                next(iter(pages.declared_languages(html)), None),
                *(text, len(text.split())),
            )


def apply_text_model(tables):
    def generate_reply(text, postprocess):
        words = text.split()
        return postprocess(", ".join(words[-10:])) if len(words) >= 10 else None

    for row in tables["documents"]:
        text = row["text"] or ""
        summary = generate_reply(text[:4000], pages.snippet)
        yield row["doc_id"], summary, generate_reply(text[:6000], pages.clean_reply)
