"""Fixed lists, patterns and formats shared by the directory jobs.

Every list here is a default: job functions take the list as a parameter, so
another city or blocklist is a call argument, not a code change.
"""

from __future__ import annotations

# Known neighbourhood names, lower case, in lookup priority order (the first
# entry found inside an address or name wins).
GAZETTEER = (
    "bole", "kirkos", "yeka", "lideta", "gulele", "arada", "kolfe keranio",
    "kolfe", "akaky kaliti", "akaky", "nifas silk lafto", "nifas silk", "lafto",
    "lemi kura", "kazanchis", "piassa", "merkato", "saris", "kality", "ayat",
    "summit", "cmc", "jemo", "gerji", "megenagna", "urael", "haile gar",
    "bisrate gebriel", "sar bet", "mexico",
)

# The sub-cities that collectors search, in the order that hood_idx counts them from 0.
SUB_CITIES = (
    "Bole", "Kirkos", "Yeka", "Lideta", "Gulele", "Arada", "Kolfe Keranio",
    "Akaky Kaliti", "Nifas Silk Lafto", "Lemi Kura",
)

# Days after which a stored listing is due for collection again, by venue type.
MAX_AGE_DAYS = {"bars": 30, "nightclubs": 30}
DEFAULT_MAX_AGE_DAYS = 60

# Aggregator hosts every web collector skips.
CORE_AGGREGATORS = (
    "tripadvisor.com", "yelp.com", "foursquare.com", "zomato.com", "google.com",
    "booking.com", "expedia.com", "hotels.com", "maps.apple.com",
)

# Reference and map sites that are never a venue's own website.
REFERENCE_SITES = ("wikipedia.org", "sewasew.com", "wikiwand.com", "mapcarta.com")

# Blocklists per web collector profile: a host containing any entry is skipped.
BLOCKLISTS = {
    "web": CORE_AGGREGATORS + ("facebook.com", "instagram.com", "twitter.com"),
    "supermarket": CORE_AGGREGATORS
    + ("facebook.com", "instagram.com", "twitter.com", "x.com", "yellowpages"),
    "smart": CORE_AGGREGATORS + REFERENCE_SITES + ("yellowpages",),
}

# Social domains kept by the link harvesters of the supermarket and free-text
# collectors, and how many plain links they keep when a page has no social link.
SOCIAL_DOMAINS = ("facebook.com", "instagram.com", "twitter.com", "linkedin.com", "t.me")
SOCIAL_RULES = {
    "supermarket": (SOCIAL_DOMAINS, 10),
    "smart": (SOCIAL_DOMAINS + ("x.com", "tiktok.com", "youtube.com"), 8),
}

# Source tags written into the master directory.
SOURCE_MAPS = "Google Maps / SerpApi"
SOURCE_WEB = "Brave Search API"

# Results per page of the web search API and the deepest page it is asked for.
WEB_PAGE_SIZE = 20
WEB_MAX_PAGES = 10

# Separator of harvested links inside one text field.
LINK_SEP = " | "

# Map search and chat link prefixes.
MAPS_URL = "https://www.google.com/maps/search/?api=1&query="
CHAT_URL = "https://web.whatsapp.com/send?phone="

# Country calling code that every contactable phone starts with.
PHONE_PREFIX = "+251"

# Placeholder texts that mean "missing" in saved listings.
NULL_SENTINELS = ("nan", "None")

UNKNOWN_HOOD = "Unknown/Other"
DEFAULT_CONTACT_NAME = "Business Owner"
DEFAULT_GREETING = "Hello"
DEFAULT_TEMPLATE = "Hello {{restaurant}}, we would like to add your business to our directory."
NAME_PLACEHOLDER = "{{restaurant}}"

# Python's notion of whitespace (str.isspace / re's \s), written as a regex
# character class that both Java and RE2 accept.
WS = r"[\t-\r\x1c-\x1f\x85\p{Z}]"
WS_CHARS = r"\t-\r\x1c-\x1f\x85\p{Z}"

# Snippet extraction patterns; \s stands for Python's Unicode whitespace.
PHONE_RE = r"(\+?251[" + WS_CHARS + r"\-]?\d[\d" + WS_CHARS + r"\-]{6,}|\+?0\d{9})"
RATING_RE = r"(?i)(\d\.\d)" + WS + r"*(?:out of 5|stars?|★|/5)"
ADDRESS_RE = (
    r"(?i)(?:address|location)[:" + WS_CHARS + r"]+([^,\n]{5,60}(?:," + WS + r"*Addis Ababa)?)"
)
# A markup tag, removed from text without inserting a space.
TAG_RE = r"<[^>]+>"
# Characters replaced by '_' in a file-safe slug.
SLUG_RE = r"[^a-z0-9]+"
# A run of cased letters (Lu, Ll, Lt) or a run of anything else.
CASE_RUN_RE = r"[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+"
# The authority of a URL: the text after '//' that follows an optional scheme.
AUTHORITY_RE = r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//([^/?#]*)"
# A decimal number as Python's float() reads it, without inf or nan.
DECIMAL_RE = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
# ISO-8601 date and time with 'T', optional fraction and a UTC offset.
ISO_TS_RE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$"

# Arrival order of a listing: collection run, sub-city, page, position.
ARRIVAL = ("run_id", "hood_idx", "page", "pos")
