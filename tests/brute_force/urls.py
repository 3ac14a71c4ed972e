"""Reference implementations of URL parsing, URL filtering and robots.txt rules."""

import hashlib
import re
from collections import Counter

URL_PATTERN = re.compile(
    r"(?:([A-Za-z][A-Za-z0-9+.-]*):)?(?://([^/?#]*))?([^?#]*)(?:\?([^#]*))?", re.DOTALL
)


def split(url):
    """Return (scheme, authority, path, query), with None for missing optional components."""
    return URL_PATTERN.match(url).groups()


def host(url):
    scheme, authority, _, _ = split(url or "")
    if scheme is None or authority is None:
        return None
    match = re.fullmatch(
        r"(\[[0-9A-Fa-f:.]+\]|[^\s:]+)(:[0-9]*)?", authority.rpartition("@")[2]
    )
    return match and match[1]


def host_key(url):
    return (host(url) or "unknown").lower()


def is_web(url):
    return host(url) is not None and split(url)[0].lower() in ("http", "https")


def document_id(company, url):
    scheme, authority, path, query = split(url)
    scheme = scheme.lower()
    authority = authority.lower().removesuffix({"http": ":80", "https": ":443"}[scheme])
    normalized_url = f"{scheme}://{authority}{path or '/'}" + (
        f"?{query}" if query else ""
    )
    return hashlib.sha1(f"{company or ''}|{normalized_url}".encode()).hexdigest()


def remove_dot_segments(path):
    output = ""
    while path:
        if path.startswith(("../", "./")):
            path = path.partition("/")[2]
        elif path.startswith("/./") or path == "/.":
            path = "/" + path[3:]
        elif path.startswith("/../") or path == "/..":
            path = "/" + path[4:]
            output = output.rpartition("/")[0]
        elif path in (".", ".."):
            path = ""
        else:
            segment = re.match("/?[^/]*", path)[0]
            path = path[len(segment) :]
            output = output + segment
    return output


def resolve(base, link):
    """Resolve a link against a base URL, following RFC 3986 section 5.2."""
    base_scheme, base_authority, base_path, base_query = split(base)
    scheme, authority, path, query = split(link)
    if scheme is not None or authority is not None:
        path = remove_dot_segments(path)
    else:
        authority = base_authority
        if not path:
            path = base_path
            query = base_query if query is None else query
        elif path.startswith("/"):
            path = remove_dot_segments(path)
        elif base_authority is not None and not base_path:
            path = remove_dot_segments("/" + path)
        else:
            path = remove_dot_segments(base_path[: base_path.rfind("/") + 1] + path)
    scheme = scheme or base_scheme
    return (
        (f"{scheme}:" if scheme else "")
        + ("" if authority is None else f"//{authority}")
        + path
        + ("" if query is None else f"?{query}")
    )


def reject_reason(tables, url, depth):
    if not is_web(url):
        return "malformed"
    if len(url) > 2048:
        return "too_long"
    if any(
        n >= 3 for segment, n in Counter(split(url)[2].split("/")).items() if segment
    ):
        return "path_repetition"
    if depth > 2:
        return "too_deep"
    for rule in sorted(tables["url_rules"], key=lambda rule: rule["rule_no"]):
        if rule["rule_set"] == "standard" and re.search(rule["regex"], url):
            return None if rule["allows"] else "rule"
    return "rule"


def parse_robots_rules(body):
    groups, after_user_agent = [], False
    for line in re.split("[\r\n]", (body or "").removeprefix("\ufeff")):
        name, colon, value = line.partition("#")[0].partition(":")
        name, value = name.strip().lower(), value.strip()
        if colon and name == "user-agent":
            if not after_user_agent:
                groups.append(([], []))
            groups[-1][0].append(value.lower())
            after_user_agent = True
        elif colon and name in ("allow", "disallow", "crawl-delay"):
            after_user_agent = False
            if groups and value and name != "crawl-delay":
                groups[-1][1].append((len(value), name == "allow", value))
    agent = "examplebot" if any("examplebot" in agents for agents, _ in groups) else "*"
    return [rule for agents, rules in groups if agent in agents for rule in rules]


def build_robots_checker(tables):
    """Return a predicate that checks whether robots.txt allows fetching a URL."""
    rules = {
        row["host"]: parse_robots_rules(row["body"]) for row in tables["robots_files"]
    }

    def is_allowed(url):
        if not is_web(url):
            return True
        _, _, path, query = split(url)
        target = (path or "/") + ("" if query is None else f"?{query}")
        for _, allowed, rule in sorted(rules.get(host_key(url), []), reverse=True):
            pattern = ".*".join(map(re.escape, rule.removesuffix("$").split("*")))
            if re.match(
                pattern + (r"\Z" if rule.endswith("$") else ""), target, re.DOTALL
            ):
                return allowed
        return True

    return is_allowed
