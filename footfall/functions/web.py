"""Parsing of IP addresses, URLs and user agents."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    regexp_extract,
    rlike,
    substring_index,
    when,
)

# (substring, platform) pairs matched against the lowercased user agent. The first match wins.
PLATFORM_RULES = (
    ("ios", "ios"),
    ("android", "android"),
    ("windows", "pc"),
    ("linux", "pc"),
)
OTHER_PLATFORM = "other"

_OCTET = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"
_IPV4 = rf"\A{_OCTET}(?:\.{_OCTET}){{3}}\z"


def is_ipv4(address: Column | str) -> Column:
    """True for four dot-separated octets, each with one to three digits and a value up to 255."""
    return rlike(address, lit(_IPV4))


def ipv4_number(address: Column | str) -> Column:
    """Convert an IPv4 address to an integer, or null if malformed. Octets with leading zeros are parsed as decimal."""
    a, b, c, d = (
        substring_index(substring_index(address, ".", position), ".", -1).try_cast(
            "long"
        )
        for position in (1, 2, 3, 4)
    )
    return when(is_ipv4(address), ((a * 256 + b) * 256 + c) * 256 + d)


def extract_page_url(url: Column | str) -> Column:
    """Strip the query string and fragment from a URL."""
    return substring_index(substring_index(url, "?", 1), "#", 1)


def extract_host(url: Column | str) -> Column:
    """Return the lowercased host after the first `://`, or '' if there is none."""
    return lower(regexp_extract(url, "://([^/?#:]*)", 1))


def extract_section(url: Column | str) -> Column:
    """Return the first path segment of a URL, such as `goods` or `search`, or '' for a home page."""
    return regexp_extract(url, "://[^/?#]*/([^/?#]*)", 1)


def platform_of(
    user_agent: Column | str, rules: Sequence[tuple[str, str]] = PLATFORM_RULES
) -> Column:
    """Return the platform of the first rule whose substring occurs in the user agent."""
    lower_agent = lower(user_agent)
    return coalesce(
        *(
            when(lower_agent.contains(substring), platform)
            for substring, platform in rules
        ),
        lit(OTHER_PLATFORM),
    )
