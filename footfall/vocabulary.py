"""Column names and labels shared by the page tag, the event store and the reports."""

# Values of the `en` parameter that the page tag sends.
FIRST_VISIT = "e_l"
PAGE_VIEW = "e_pv"
SEARCH = "e_s"
ADD_TO_CART = "e_ad"
ORDER = "e_ord"
PAYMENT = "e_pay"

# Location placeholders for an IP address that matches no rule and for a rollup level.
UNKNOWN = "unknown"
ALL = "all"

# Deduplication key: beacons with equal values in these columns are the same event.
EVENT_KEY = ("access_time", "uid", "en")

LOCATION_COLUMNS = ("country", "province", "city")

# Traffic counters: new users, unique visitors, page views, sessions and single-event sessions.
FLOW_MEASURES = ("nu", "uv", "pv", "sn", "bounces")
