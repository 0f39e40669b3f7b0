"""Column groups and types of atomic (decoded) web-tracking events.

Every operator in this package reads events by column name, so the names and
types below are the contract between the sources (which produce events) and
the model operators (which consume them).  All columns are nullable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
D = T.DoubleType()
B = T.BooleanType()
TS = T.TimestampType()

# Column groups, each in the order the page views table lists them.
USER = [("user_id", S), ("domain_userid", S), ("network_userid", S)]
SESSION = [("domain_sessionid", S), ("domain_sessionidx", L)]
PAGE = [
    ("page_title", S), ("page_urlscheme", S), ("page_urlhost", S), ("page_urlport", L),
    ("page_urlpath", S), ("page_urlquery", S), ("page_urlfragment", S),
]
REFERRER = [
    ("refr_urlscheme", S), ("refr_urlhost", S), ("refr_urlport", L), ("refr_urlpath", S),
    ("refr_urlquery", S), ("refr_urlfragment", S), ("refr_medium", S), ("refr_source", S),
    ("refr_term", S),
]
MARKETING = [
    ("mkt_medium", S), ("mkt_source", S), ("mkt_term", S), ("mkt_content", S),
    ("mkt_campaign", S), ("mkt_clickid", S), ("mkt_network", S),
]
LOCATION = [
    ("geo_country", S), ("geo_region", S), ("geo_region_name", S), ("geo_city", S),
    ("geo_zipcode", S), ("geo_latitude", D), ("geo_longitude", D), ("geo_timezone", S),
]
NETWORK = [("user_ipaddress", S), ("ip_isp", S), ("ip_organization", S), ("ip_domain", S),
           ("ip_netspeed", S)]
BROWSER = [("useragent", S), ("br_name", S), ("br_family", S), ("br_version", S),
           ("br_type", S), ("br_renderengine", S), ("br_lang", S)]
DEVICE = [("dvce_type", S), ("dvce_ismobile", B)]
OS = [("os_name", S), ("os_family", S), ("os_manufacturer", S), ("os_timezone", S)]

WEB_PAGE_CONTEXT_TYPE = T.ArrayType(T.StructType([T.StructField("id", S)]))

# Fields of the parsed user-agent context, paired with the flat names they get
# when flattened (page views with user agent, user_agent_fields).
UA_FIELDS = [
    ("useragentFamily", "useragent_family"),
    ("useragentMajor", "useragent_major"),
    ("useragentMinor", "useragent_minor"),
    ("useragentPatch", "useragent_patch"),
    ("useragentVersion", "useragent_version"),
    ("osFamily", "os_family"),
    ("osMajor", "os_major"),
    ("osMinor", "os_minor"),
    ("osPatch", "os_patch"),
    ("osVersion", "os_version"),
    ("deviceFamily", "device_family"),
]
UA_CONTEXT_TYPE = T.ArrayType(T.StructType([T.StructField(f, S) for f, _ in UA_FIELDS]))

WEB_PAGE_CONTEXT = "contexts_com_example_web_page_1"
UA_CONTEXT = "contexts_com_example_ua_parser_context_1"

# Flat columns of an atomic event, in storage order.
EVENT_COLUMNS = (
    [("event_id", S), ("app_id", S), ("platform", S), ("collector_tstamp", TS),
     ("dvce_created_tstamp", TS), ("derived_tstamp", TS), ("event_name", S),
     ("name_tracker", S)]
    + USER + SESSION + PAGE + REFERRER + MARKETING + LOCATION + NETWORK + BROWSER + DEVICE + OS
)


def atomic_schema(vendor: str = "com.example") -> T.StructType:
    """The full atomic events schema: flat columns then the two context arrays."""
    prefix = "contexts_" + vendor.replace(".", "_")
    fields = [T.StructField(n, t) for n, t in EVENT_COLUMNS]
    fields.append(T.StructField(f"{prefix}_web_page_1", WEB_PAGE_CONTEXT_TYPE))
    fields.append(T.StructField(f"{prefix}_ua_parser_context_1", UA_CONTEXT_TYPE))
    return T.StructType(fields)


# The dimension layout of the page views table: one row per page view.
PAGE_VIEW_DIMENSIONS = (
    [n for n, _ in USER + SESSION] + ["page_view_id"]
    + [n for n, _ in PAGE + REFERRER + MARKETING + LOCATION + NETWORK]
    + ["app_id"] + [n for n, _ in BROWSER + DEVICE + OS]
    + ["name_tracker", "dvce_created_tstamp"]
)

# The dimension layout of page views with parsed user agent: no br_version,
# br_type, os_name or flat os_family; the eleven user-agent fields instead.
PAGE_VIEW_UA_DIMENSIONS = (
    [n for n, _ in USER + SESSION + PAGE + REFERRER + MARKETING + LOCATION + NETWORK]
    + ["app_id", "useragent", "br_name", "br_family", "br_renderengine", "br_lang"]
    + [n for n, _ in DEVICE]
    + [flat for _, flat in UA_FIELDS]
    + ["os_manufacturer", "os_timezone", "name_tracker", "dvce_created_tstamp", "event_id",
       "page_view_id"]
)

ENGAGEMENT_COLUMNS = ["page_view_id", "min_tstamp", "max_tstamp", "pv_count", "pp_count",
                      "time_engaged_in_s"]


def context_column(df: DataFrame, name: str, major: int = 1, column: str | None = None) -> str:
    """Find the context array column ``contexts_<vendor>_<name>_<major>`` of ``df``.

    ``column`` overrides the lookup.  Exactly one column may match.
    """
    if column is not None:
        return column
    suffix = f"_{name}_{major}"
    found = [c for c in df.columns if c.startswith("contexts_") and c.endswith(suffix)]
    if len(found) != 1:
        raise ValueError(f"expected one context column ending in {suffix!r}, found {found}")
    return found[0]
