"""Predicates and aggregates over event columns."""

from pyspark.sql import Column
from pyspark.sql.functions import col, count_if

from footfall.functions.text import not_blank
from footfall.vocabulary import ADD_TO_CART, PAGE_VIEW, SEARCH


def is_event(*names: str) -> Column:
    """True if the event name exactly matches one of `names`."""
    return col("en").isin(*names)


def count_events(name: str) -> Column:
    """Return an aggregate expression that counts events named `name`."""
    return count_if(is_event(name))


def has_session_id() -> Column:
    return col("sid").isNotNull()


def is_cart_addition() -> Column:
    """True for an add-to-cart event with a non-blank product id, whether or not it is in the catalogue."""
    return is_event(ADD_TO_CART) & not_blank("gid")


def is_product_view() -> Column:
    """True for a page view with a non-blank product id, whether or not it is in the catalogue."""
    return is_event(PAGE_VIEW) & not_blank("gid")


def is_search() -> Column:
    """True for a search event with a non-blank keyword."""
    return is_event(SEARCH) & not_blank("kw")


def is_page_view_with_url() -> Column:
    """True for a page view with a non-null URL."""
    return is_event(PAGE_VIEW) & col("url").isNotNull()
