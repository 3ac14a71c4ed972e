"""Reference implementation of contact extraction for a single page."""

import json
import re

from tests.brute_force import urls
from tests.brute_force.dom import jsonld, parse
from tests.brute_force.pages import (
    as_list,
    get_first_content_attr,
    hrefs,
    html_lang,
    main_content,
    normalize_whitespace,
)
from tests.brute_force.values import (
    ADDRESS_PROPERTIES,
    COUNTRY_TLDS,
    SOCIAL_PREFIXES,
    STREET_WORDS,
)

POSTAL_NUMBER = re.compile(r"\b\d{3,6}\b")
STREET_WORD = re.compile(
    rf"\b({'|'.join(map(re.escape, STREET_WORDS))})\b", re.IGNORECASE
)


def get_first_non_empty(mapping, *keys):
    return next((mapping[key] for key in keys if mapping.get(key)), None)


def emails(html):
    regex_emails = re.findall(
        r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}", html or ""
    )
    mailto_emails = [
        h[7:].partition("?")[0].strip()
        for h in hrefs(html)
        if h[:7].lower() == "mailto:"
    ]
    return sorted({*regex_emails, *mailto_emails} - {""})


def social_links(html):
    platform_links = []
    for platform, prefix in sorted(SOCIAL_PREFIXES.items()):
        pattern = re.compile(rf"https?://{prefix}[^\s\"'>]+", re.IGNORECASE)
        anchors = [href.strip() for href in hrefs(html) if pattern.search(href)]
        if links := sorted({*pattern.findall(html or ""), *anchors}):
            platform_links.append((platform, links))
    return platform_links


def country(url, html):
    def parse_region(tag, separators):
        return next((tag.rpartition(s)[2] for s in separators if s in tag), "")

    candidates = []
    for item in jsonld(html):
        address = get_first_non_empty(item, "address", "Address", "postalAddress")
        name = isinstance(address, dict) and get_first_non_empty(
            address, "addressCountry", "country"
        )
        if isinstance(name, str) and len(name.strip()) >= 2:
            candidates.append((name.strip(), "jsonld"))
    candidates.append(
        (
            parse_region(
                get_first_content_attr(html, property="og:locale") or "", "_-"
            ),
            "og:locale",
        )
    )
    candidates.append(
        (parse_region((html_lang(html) or "").strip(), "-_"), "html_lang")
    )
    if (tld := urls.host_key(url).rpartition(".")[2]) in COUNTRY_TLDS:
        candidates.append((tld.replace("uk", "gb"), "tld"))
    return next(
        ((value.upper(), source) for value, source in candidates if value), (None, None)
    )


def extract_phone_candidates(html):
    """Return the set of (kind, raw number) pairs for phone and fax candidates."""
    phones = [h.strip()[4:] for h in hrefs(html) if h.strip()[:4].lower() == "tel:"]
    for item in jsonld(html):
        phones += [get_first_non_empty(item, "telephone", "phone", "contactTelephone")]
        phones += [item.get("faxNumber")]
        for contact in as_list(item.get("contactPoint")):
            if isinstance(contact, dict):
                phones += [
                    get_first_non_empty(contact, "telephone", "phone"),
                    contact.get("faxNumber"),
                ]
    for text in (html or "", main_content(html)):
        phones += re.findall(r"\+?\d[\d\s().-]{6,}\d", text)
    faxes = re.findall(r"(?i)fax[:\s]*([+\d][\d\s().-]{6,}\d)", html or "")
    return {
        (kind, number.strip())
        for kind, candidates in (("phone", phones), ("fax", faxes))
        for number in candidates
        if isinstance(number, str) and number.strip()
    }


def normalize_number(candidate, default_country, plans):
    without_extension = re.sub(r"(?i)\sext[:.]?\s*\d+\Z", "", candidate)
    digits = "".join(str(int(digit)) for digit in re.findall(r"\d", without_extension))
    for plan in sorted(plans, key=lambda plan: plan["country"]):
        if candidate.startswith("+") and digits.startswith(plan["calling_code"]):
            national_number = digits.removeprefix(plan["calling_code"])
        elif not candidate.startswith("+") and plan["country"] == (
            default_country or "US"
        ):
            national_number = digits
        else:
            continue
        for number in (
            national_number.removeprefix(plan["trunk_prefix"] or ""),
            national_number,
        ):
            if len(number) in plan["lengths"]:
                return f"+{plan['calling_code']}{number}"
    return "".join(re.findall(r"[\d+]", candidate))


def numbers(url, html, plans):
    """Return sorted, deduplicated (kind, normalized number) pairs."""
    page_country = country(url, html)[0]
    pairs = {
        (kind, normalize_number(raw, page_country, plans))
        for kind, raw in extract_phone_candidates(html)
    }
    return sorted(pair for pair in pairs if pair[1])


def jsonld_addresses(html):
    """Return JSON-LD addresses as (street, locality, region, postal code, country, raw text).

    The tag and text address extractors use the same tuple layout.
    """

    def to_text(value):
        if isinstance(value, str):
            return value or None
        return json.dumps(value) if isinstance(value, int | float) else None

    addresses = []
    for item in jsonld(html):
        is_address = str(item.get("@type")).lower() in ("postaladdress", "address")
        nested = [
            v
            for key, v in item.items()
            if key.lower() == "address" and isinstance(v, dict)
        ]
        for address in [item] * is_address + nested:
            values = [to_text(address.get(key)) for key in ADDRESS_PROPERTIES.values()]
            addresses.append(
                (*values, normalize_whitespace(" ".join(filter(None, values))))
            )
    return [address for address in addresses if address[-1]]


def _split_address_parts(raw):
    return [part.strip() for part in re.split("[\n,;]", raw) if part.strip()]


def _split_address(raw, postal_code):
    street, locality = [*_split_address_parts(raw), None, None][:2]
    return street, locality, None, postal_code, None, raw


def tag_addresses(html):
    texts = filter(
        None, [element.joined_text() for element in parse(html).find("address")]
    )
    return [
        _split_address(
            raw,
            next(
                (p for p in _split_address_parts(raw)[::-1] if re.search(r"\d{3}", p)),
                None,
            ),
        )
        for raw in texts
    ]


def text_addresses(html):
    addresses = []
    for text in [
        element.joined_text() for element in parse(html).find("p", "div", "li")
    ]:
        postal_match = POSTAL_NUMBER.search(text)
        n_digits = sum(map(str.isdecimal, text))
        n_letters = len(re.findall("[A-Za-z\u00c0-\u017f\u0600-\u06ff]", text))
        has_valid_length = len(text) < 400 and len(text.split()) >= 3
        if (
            has_valid_length
            and (postal_match or STREET_WORD.search(text))
            and n_digits <= max(6, 2 * n_letters)
        ):
            addresses.append(
                _split_address(
                    normalize_whitespace(text), postal_match and postal_match[0]
                )
            )
    return addresses


def extract_addresses(html):
    """Return deduplicated address tuples, each prefixed with its source."""
    merged = {}
    extractors = {
        "jsonld": jsonld_addresses,
        "tag": tag_addresses,
        "text": text_addresses,
    }
    for source, extract in extractors.items():
        for address in extract(html):
            merged.setdefault(
                normalize_whitespace(address[-1]).lower(), (source, *address)
            )
    return list(merged.values())


def record(url, html, plans):
    """Return the page's contact record: (emails, phones, faxes, social links, addresses)."""
    pairs = numbers(url, html, plans)
    return (
        emails(html),
        [number for kind, number in pairs if kind == "phone"],
        [number for kind, number in pairs if kind == "fax"],
        social_links(html),
        [address[1:] for address in extract_addresses(html)],
    )
