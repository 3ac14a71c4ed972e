"""Reference implementations of the response and frontier jobs. Events are applied sequentially."""

import json
import re
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from tests.brute_force import pages, urls
from tests.brute_force.dom import parse

AS_OF = datetime(2024, 1, 16, tzinfo=UTC)
MAX_BODY = 5 * 1024 * 1024
CHARSETS = (
    "UTF-8 UTF-16LE US-ASCII ISO-8859-1 ISO-8859-15 windows-1252 windows-1256 Shift_JIS"
)
CONTENT_TYPE_KEYS = "Content-Type parse.Content-Type http.content.type"
CHARSET_KEYS = (
    "charset parse.charset parse.Content-Encoding Content-Encoding Content-Type"
)


def values(response, key):
    return dict(response["metadata"] or []).get(key) or []


def value(response, key):
    return next(iter(values(response, key)), None)


def status(response):
    return {2: "FETCHED", 3: "REDIRECTION"}.get(
        (response["status_code"] or 0) // 100, "ERROR"
    )


def is_sitemap(response):
    return status(response) == "FETCHED" and value(response, "isSitemap") == "true"


def is_page(response):
    return status(response) == "FETCHED" and not is_sitemap(response)


def sort_by_fetch_time(responses):
    return sorted(responses, key=lambda r: (r["fetched_at"], r["fetch_id"]))


def latest(responses):
    return {response["url"]: response for response in sort_by_fetch_time(responses)}


def earliest(responses):
    return {
        response["url"]: response
        for response in reversed(sort_by_fetch_time(responses))
    }


def due(tables):
    return [
        row
        for row in tables["frontier"]
        if row["url"].strip()
        and row["status"] in ("NEW", "DISCOVERED")
        and (row["nextfetchdate"] or AS_OF) <= AS_OF
    ]


def decode(response):
    supported = {name.lower(): name for name in CHARSETS.split()}
    headers = [(value(response, key) or "").lower() for key in CHARSET_KEYS.split()]
    candidates = [
        name.strip()
        for text in headers
        for name in (text.partition("charset=")[2], text)
    ]
    charset = next(
        (supported[name] for name in candidates if name in supported), "UTF-8"
    )
    body = response["content"]
    return charset, None if body is None else body[:MAX_BODY].decode(charset, "replace")


def screen_response(response):
    """Return (content type, rejection reason, cleaned HTML, HTML length, truncation flag)."""
    body = decode(response)[1]
    content_types = [value(response, key) for key in CONTENT_TYPE_KEYS.split()]
    content_type = next((text for text in content_types if text and text.strip()), None)
    if not body:
        reason = "empty_html"
    elif content_type and not re.search("html|xml", content_type.lower()):
        reason = "non_html_content"
    elif "<" not in body:
        reason = "content_not_html_like"
    else:
        cleaned = body.replace("\0", "")
        html = cleaned[:900_000]
        return content_type, None, html, len(html), html != cleaned
    return content_type, reason, None, None, None


def get_redirect_targets(response):
    location = (value(response, "Location") or "").strip()
    is_redirect = status(response) == "REDIRECTION" and location
    return [urls.resolve(response["url"], location)] if is_redirect else []


def entries(response):
    """Parse a sitemap response into a mapping of URL to (kind, lastmod)."""

    def find_children(node, name):
        return [child for child in node.childNodes if child.nodeName == name]

    def get_child_text(node, name):
        nodes = [n for child in find_children(node, name)[:1] for n in child.childNodes]
        return "".join(
            n.data for n in nodes if n.nodeName in ("#text", "#cdata-section")
        ).strip()

    if not is_sitemap(response):
        return {}
    try:
        root = minidom.parseString(decode(response)[1] or "").documentElement
    except ExpatError:
        return {}
    entry_types = {"urlset": ("url", "page"), "sitemapindex": ("sitemap", "sitemap")}
    entry_tag, kind = entry_types.get(root.nodeName, (None, None))
    entries_by_url = {}
    for entry in find_children(root, entry_tag):
        if url := get_child_text(entry, "loc"):
            entries_by_url.setdefault(
                url, (kind, get_child_text(entry, "lastmod") or None)
            )
    return entries_by_url


def get_outlinks(response):
    html = screen_response(response)[2] if is_page(response) else None
    base_url = response["url"]
    for element in [e for e in parse(html).find("base") if e.get("href") is not None][
        :1
    ]:
        base_url = urls.resolve(base_url, element.get("href").strip())
    targets = [href.strip() for href in pages.hrefs(html)]
    links = [
        urls.resolve(base_url, target)
        for target in targets
        if target[:1] not in ("", "#")
    ]
    return pages.distinct(filter(urls.is_web, links))[:200]


def get_latest_renderings(tables):
    rows = sorted(
        tables["rendered_pages"], key=lambda r: (r["timestamp_ms"], r["html_content"])
    )
    return {row["url"]: row["html_content"] for row in rows}


def enrich(response, renderings):
    """Return (method, reason, status code, text, source HTML). The HTML is None on fallback."""
    url = response["url"]
    _, reject_reason, html, _, _ = screen_response(response)
    fallback_text = (
        (decode(response)[1] or "") if reject_reason else pages.body_text(html)
    )
    status_code = pages.outcome(url, renderings.get(url))[0]
    if status_code == 200:
        rendered_html = renderings[url]
        return (
            "rendered+main_content",
            None,
            200,
            pages.main_content(rendered_html),
            rendered_html,
        )
    if status_code != 204:
        if reject_reason:
            return "fallback", reject_reason, None, fallback_text, None
        status_code = pages.outcome(url, html)[0]
    if status_code == 200:
        return "main_content", None, 200, pages.main_content(html), html
    return "fallback", f"http_{status_code}", status_code, fallback_text, None


def apply_events(tables, events):
    """Upsert (URL, status, time, depth) events in input order and return the new frontier rows."""
    frontier = {row["url"]: dict(row) for row in tables["frontier"]}
    for url, event_status, event_time, depth in events:
        host = urls.host(url) or "unknown"
        defaults = dict(
            url=url, status=None, nextfetchdate=event_time, metadata=None, bucket=0
        )
        row = frontier.setdefault(url, dict(defaults, host=host, depth=depth))
        row["status"] = {"DISCOVERED": "NEW", "REDIRECTION": "REDIRECT"}.get(
            event_status, event_status
        )
        if delay_minutes := {"FETCHED": 1440, "ERROR": 30}.get(event_status):
            row["nextfetchdate"] = event_time + timedelta(minutes=delay_minutes)
    return [tuple(row.values()) for row in frontier.values()]


def derive_events(tables, response):
    event_time = response["fetched_at"]
    depth = response["depth"] or 0
    for url in [*get_redirect_targets(response), *entries(response)]:
        if not urls.reject_reason(tables, url, depth + 1):
            yield url, "DISCOVERED", event_time, depth + 1
    if response["url"].strip():
        yield response["url"], status(response), event_time, depth


def decode_pages(tables):
    return [(r["fetch_id"], *decode(r)) for r in tables["responses"]]


def screen_pages(tables):
    return [
        (r["fetch_id"], *screen_response(r))
        for r in filter(is_page, tables["responses"])
    ]


def extract_outlinks(tables):
    for r in tables["responses"]:
        yield from [
            (r["fetch_id"], pos, r["url"], link)
            for pos, link in enumerate(get_outlinks(r))
        ]


def sitemap_entries(tables):
    for response in tables["responses"]:
        depth = (response["depth"] or 0) + 1
        for url, entry in entries(response).items():
            yield response["fetch_id"], url, *entry, depth, urls.reject_reason(
                tables, url, depth
            )


def fetch_status_events(tables):
    due_urls = {row["url"] for row in due(tables)}
    for r in [
        response for response in tables["responses"] if response["url"] in due_urls
    ]:
        depth = r["depth"] or 0
        size = (
            min(len(r["content"] or b""), MAX_BODY) if status(r) == "FETCHED" else None
        )
        yield r["fetch_id"], status(r), r["url"], r["fetched_at"], depth, size
        for target in get_redirect_targets(r):
            yield r["fetch_id"], "DISCOVERED", target, r["fetched_at"], depth + 1, None


def enrich_fetched_pages(tables):
    renderings = get_latest_renderings(tables)
    for response in filter(is_page, tables["responses"]):
        *extraction_fields, text, html = enrich(response, renderings)
        yield response["fetch_id"], response[
            "url"
        ], *extraction_fields, text, html and len(text)


def index_extraction_notes(tables):
    renderings = get_latest_renderings(tables)
    for url, response in latest(list(filter(is_page, tables["responses"]))).items():
        method, reason, status_code, text, html = enrich(response, renderings)
        content_type, reject_reason, _, length, html_truncated = screen_response(
            response
        )
        screening_fields = [
            None if reject_reason == "empty_html" else content_type,
            length,
            html_truncated,
        ]
        if pages.outcome(url, renderings.get(url))[0] in (200, 204):
            screening_fields = [None] * 3
        is_truncated = (
            bool(html_truncated) or len(response["content"] or b"") > 5_242_880
        )
        fetch_fields = url, response["fetch_id"], response["fetched_at"]
        extraction_fields = text, method, reason, status_code, html and len(text)
        yield *fetch_fields, *extraction_fields, *screening_fields, is_truncated and method != "rendered+main_content"


def extraction_method_report(tables):
    lengths_by_group = defaultdict(list)
    host_totals = Counter()
    for _, url, method, reason, _, text, _ in enrich_fetched_pages(tables):
        lengths_by_group[urls.host_key(url), method, reason or "none"].append(len(text))
        host_totals[urls.host_key(url)] += 1
    for group, lengths in lengths_by_group.items():
        yield *group, len(lengths), len(lengths) / host_totals[group[0]], sum(
            lengths
        ) / len(lengths)


def resolve_redirect_chains(tables):
    responses = latest(tables["responses"])
    targets = {
        url: t
        for url, response in responses.items()
        for t in get_redirect_targets(response)
    }
    for start_url in targets:
        url, visited = start_url, set()
        while url in targets and url not in visited:
            visited.add(url)
            url = targets[url]
        if url in visited:
            yield start_url, None, None, None, True
        else:
            yield start_url, url, len(visited), responses.get(url, {}).get(
                "status_code"
            ), False


def parse_valid_seeds(tables):
    for row in tables["start_urls"]:
        seed = (row["line"] or "").strip()
        try:
            seed = json.loads(seed).get("url") if seed.startswith("{") else seed
        except ValueError:
            continue
        if isinstance(seed, str) and len(seed) <= 2048 and urls.is_web(seed):
            yield seed


def trace_seeds(tables):
    chains = {
        url: (final_url, hops)
        for url, final_url, hops, *_ in resolve_redirect_chains(tables)
    }
    statuses = {row["url"]: row["status"] for row in tables["frontier"]}
    indexed_at = {row["url"]: row["indexed_at"] for row in tables["search_index"]}
    responses = latest(tables["responses"])
    is_allowed = urls.build_robots_checker(tables)
    for seed in set(parse_valid_seeds(tables)):
        final_url, hops = chains.get(seed, (seed, 0))
        status_code = responses.get(final_url, {}).get("status_code")
        outcomes = {
            "redirect_loop": final_url is None,
            "indexed": final_url in indexed_at,
            "not_indexed": 200 <= (status_code or 0) < 300,
            "failed": final_url in responses,
            "denied": final_url and not is_allowed(final_url),
            "no_response": final_url in statuses,
        }
        outcome = next(filter(outcomes.get, outcomes), "not_queued")
        yield seed, statuses.get(seed), final_url, hops, status_code, indexed_at.get(
            final_url
        ), outcome


def refilter_stored_crawl(tables):
    depths = {row["url"]: row["depth"] or 0 for row in tables["frontier"]}
    indexed_urls = {row["url"] for row in tables["search_index"]}
    is_allowed = urls.build_robots_checker(tables)
    for url in depths.keys() | indexed_urls:
        depth = depths.get(url, 0)
        reason = urls.reject_reason(tables, url, depth) or (
            None if is_allowed(url) else "robots"
        )
        action = "removed" if reason else "kept"
        yield url, depth, reason, *[
            action if url in table else None for table in (depths, indexed_urls)
        ]


def reach_by_depth(tables):
    links = defaultdict(set)
    for event in tables["status_events"]:
        if event["status"] == "DISCOVERED" and (event["url"] or "").strip():
            links[event["source_url"]].add(event["url"])
    frontier_urls = {row["url"] for row in tables["frontier"]}
    level_urls = {
        row["url"]
        for row in tables["frontier"]
        if row["depth"] == 0 and row["url"].strip()
    }
    visited, hosts, depth = set(), set(), 0
    while level_urls:
        visited |= level_urls
        new_hosts = set(map(urls.host_key, level_urls)) - hosts
        yield depth, len(level_urls), len(visited), len(new_hosts), len(
            level_urls - frontier_urls
        )
        level_urls = {target for url in level_urls for target in links[url]} - visited
        hosts, depth = hosts | new_hosts, depth + 1


def seed_from_sitemaps(tables):
    responses = latest(tables["responses"])
    frontier_urls = {row["url"] for row in tables["frontier"]}
    bodies = [
        (row["body"] or "").removeprefix("\ufeff") for row in tables["robots_files"]
    ]
    lines = [
        line.partition("#")[0] for body in bodies for line in re.split("[\r\n]", body)
    ]
    candidates = {
        (location.strip(), "sitemap")
        for directive, _, location in (line.partition(":") for line in lines)
        if directive.strip().lower() == "sitemap"
    }
    depths, sitemaps = {}, set()
    for depth in range(3):
        candidates = {
            (url, kind)
            for url, kind in candidates
            if not urls.reject_reason(tables, url, depth)
        }
        depths = {url: depth for url, _ in candidates} | depths
        level_sitemaps = {url for url, kind in candidates if kind == "sitemap"}
        sitemaps |= level_sitemaps
        parsed_sitemaps = [
            entries(responses[url]) for url in level_sitemaps if url in responses
        ]
        candidates = {
            (url, kind)
            for sitemap in parsed_sitemaps
            for url, (kind, _) in sitemap.items()
        }
    return [
        (url, depth, url in sitemaps, url not in frontier_urls)
        for url, depth in depths.items()
    ]


def crawl_round(tables):
    is_allowed = urls.build_robots_checker(tables)
    responses = earliest(tables["responses"])
    events = []
    for url in [row["url"] for row in due(tables)]:
        if not is_allowed(url):
            events.append((url, "ERROR", AS_OF, 0))
        elif url in responses:
            events += derive_events(tables, responses[url])
    events.sort(key=lambda event: (event[2], event[1] != "DISCOVERED", event[3]))
    return apply_events(tables, events)


def continuous_crawl(tables):
    ordered_responses = sorted(
        tables["responses"], key=lambda response: response["fetch_id"]
    )
    indexed_at = {row["url"]: row["indexed_at"] for row in tables["search_index"]}
    for url, page in latest(filter(is_page, ordered_responses)).items():
        indexed_at[url] = max(
            page["fetched_at"], indexed_at.get(url, page["fetched_at"])
        )
    events = [
        event
        for response in ordered_responses
        for event in derive_events(tables, response)
    ]
    return [(*row, indexed_at.get(row[0])) for row in apply_events(tables, events)]


def link_following_crawl(tables):
    is_allowed = urls.build_robots_checker(tables)
    responses = latest(tables["responses"])
    visited = {}
    level_urls = {row["url"] for row in due(tables) if not row["depth"]}
    for depth in range(3):
        discovered_urls = set()
        for url in level_urls - set(visited):
            if not is_allowed(url):
                visited[url] = depth, "DENIED"
            elif response := responses.get(url):
                visited[url] = depth, status(response)
                discovered_urls |= {
                    *get_redirect_targets(response),
                    *entries(response),
                    *get_outlinks(response),
                }
            else:
                visited[url] = depth, "PENDING"
        level_urls = {
            url
            for url in discovered_urls
            if not urls.reject_reason(tables, url, depth + 1)
        }
    return [(url, *visit) for url, visit in visited.items()]
