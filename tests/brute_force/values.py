"""Word lists that affect results, duplicated here so tests catch errors in the library's copies."""

STOP_WORDS = """
    keyword keywords tag tags about after also an and are as at be before by can for from has have
    he her here his in into is it its more most not of on or other our out over shall she than that
    the their them then there they this to under us use used using via was we were will with you
    your
""".split()

STREET_WORDS = """
    street st. road rd. avenue ave. boulevard blvd lane ln. way platz straße strasse خیابان no. no:
    suite apt apartment
""".split()

# Maps each address field to its schema.org property.
ADDRESS_PROPERTIES = {
    "street_address": "streetAddress",
    "locality": "addressLocality",
    "region": "addressRegion",
    "postal_code": "postalCode",
    "country": "addressCountry",
}

COUNTRY_TLDS = "us uk de fr ir ca au nl es it ch se no be dk fi at br in jp kr".split()

# Regex for each platform's URL prefix, excluding the scheme.
SOCIAL_PREFIXES = {
    **{
        name: rf"(?:www\.)?{name}\.(?:com|example)/"
        for name in "facebook twitter instagram linkedin youtube tiktok xing".split()
    },
    "telegram": r"(?:t|telegram)\.(?:me|example)/",
    "whatsapp": r"wa\.(?:me|example)/",
    "pinterest": r"(?:www\.)?pinterest\.",
}
