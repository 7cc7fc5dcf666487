"""Fixed layouts and code tables of the advertising log.

The ad log has 85 positional fields.  Their names and types below are the
layout every job relies on: ingest assigns them by position, later jobs read
them by name.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 85 fields of one ad log line, in log order, with their types
# ("string", "int" or "double").
LOG_FIELDS: list[tuple[str, str]] = [
    ("sessionid", "string"),
    ("advertisersid", "int"),
    ("adorderid", "int"),
    ("adcreativeid", "int"),
    ("adplatformproviderid", "int"),
    ("sdkversion", "string"),
    ("adplatformkey", "string"),
    ("putinmodeltype", "int"),
    ("requestmode", "int"),
    ("adprice", "double"),
    ("adppprice", "double"),
    ("requestdate", "string"),
    ("ip", "string"),
    ("appid", "string"),
    ("appname", "string"),
    ("uuid", "string"),
    ("device", "string"),
    ("client", "int"),
    ("osversion", "string"),
    ("density", "string"),
    ("pw", "int"),
    ("ph", "int"),
    ("long", "string"),
    ("lat", "string"),
    ("provincename", "string"),
    ("cityname", "string"),
    ("ispid", "int"),
    ("ispname", "string"),
    ("networkmannerid", "int"),
    ("networkmannername", "string"),
    ("iseffective", "int"),
    ("isbilling", "int"),
    ("adspacetype", "int"),
    ("adspacetypename", "string"),
    ("devicetype", "int"),
    ("processnode", "int"),
    ("apptype", "int"),
    ("district", "string"),
    ("paymode", "int"),
    ("isbid", "int"),
    ("bidprice", "double"),
    ("winprice", "double"),
    ("iswin", "int"),
    ("cur", "string"),
    ("rate", "double"),
    ("cnywinprice", "double"),
    ("imei", "string"),
    ("mac", "string"),
    ("idfa", "string"),
    ("openudid", "string"),
    ("androidid", "string"),
    ("rtbprovince", "string"),
    ("rtbcity", "string"),
    ("rtbdistrict", "string"),
    ("rtbstreet", "string"),
    ("storeurl", "string"),
    ("realip", "string"),
    ("isqualityapp", "int"),
    ("bidfloor", "double"),
    ("aw", "int"),
    ("ah", "int"),
    ("imeimd5", "string"),
    ("macmd5", "string"),
    ("idfamd5", "string"),
    ("openudidmd5", "string"),
    ("androididmd5", "string"),
    ("imeisha1", "string"),
    ("macsha1", "string"),
    ("idfasha1", "string"),
    ("openudidsha1", "string"),
    ("androididsha1", "string"),
    ("uuidunknow", "string"),
    ("userid", "string"),
    ("iptype", "int"),
    ("initbidprice", "double"),
    ("adpayment", "double"),
    ("agentrate", "double"),
    ("lomarkrate", "double"),
    ("adxrate", "double"),
    ("title", "string"),
    ("keywords", "string"),
    ("tagid", "string"),
    ("callbackdate", "string"),
    ("channelid", "string"),
    ("mediatype", "int"),
]

LOG_FIELD_COUNT = len(LOG_FIELDS)

_SPARK_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "double": T.DoubleType()}

EVENT_SCHEMA = T.StructType(
    [T.StructField(name, _SPARK_TYPES[kind], True) for name, kind in LOG_FIELDS]
)

NUMERIC_FIELDS = [(name, kind) for name, kind in LOG_FIELDS if kind != "string"]

# Device identifier columns in priority order with the prefix each value gets:
# raw forms, then MD5 forms, then SHA-1 forms.
ID_COLUMNS: list[tuple[str, str]] = [
    ("imei", "IM"),
    ("mac", "MC"),
    ("idfa", "ID"),
    ("openudid", "OD"),
    ("androidid", "AD"),
    ("imeimd5", "IM"),
    ("macmd5", "MC"),
    ("idfamd5", "ID"),
    ("openudidmd5", "OD"),
    ("androididmd5", "AD"),
    ("imeisha1", "IM"),
    ("macsha1", "MC"),
    ("idfasha1", "ID"),
    ("openudidsha1", "OD"),
    ("androididsha1", "AD"),
]

# User key for events that carry no device identifier ("other").
NO_ID_USER = "其他"
# App tag value when neither the event nor the dictionary names the app.
APP_TAG_FALLBACK = "其他"
# Report key when neither the event nor the dictionary names the app.
APP_REPORT_FALLBACK = "unknow"

# Operating-system codes by client number; anything else is D00010004.
OS_CODES = {1: "D00010001", 2: "D00010002", 3: "D00010003"}
OS_OTHER = "D00010004"
# Network codes by exact network name; anything else is D00020005.
NETWORK_CODES = {"Wifi": "D00020001", "4G": "D00020002", "3G": "D00020003", "2G": "D00020004"}
NETWORK_OTHER = "D00020005"
# Carrier codes by exact carrier name (China Mobile, Unicom, Telecom);
# anything else is D00030004.
CARRIER_CODES = {"移动": "D00030001", "联通": "D00030002", "电信": "D00030003"}
CARRIER_OTHER = "D00030004"

# Bounding box (inclusive) of the area whose places are looked up.
LON_MIN, LON_MAX = 73.0, 136.0
LAT_MIN, LAT_MAX = 3.0, 53.0

# Geohash base-32 alphabet.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"
GEOHASH_LENGTH = 6

# Keyword tokens are kept when their UTF-16 length lies in this range.
KEYWORD_MIN_LENGTH, KEYWORD_MAX_LENGTH = 3, 8

# Names of the nine report measures, in report order.
MEASURES = [
    "raw_requests",
    "valid_requests",
    "ad_requests",
    "impressions",
    "clicks",
    "bids",
    "wins",
    "win_cost",
    "ad_payment",
]
COUNT_MEASURES = MEASURES[:7]
MONEY_MEASURES = MEASURES[7:]

# Table names of the project's inputs.
AD_EVENTS = "ad_events"
AD_LOG_LINES = "ad_log_lines"
APP_DICTIONARY = "app_dictionary"
STOPWORDS = "stopwords"
GEO_CELLS = "geo_cells"
GEOCODE_RESPONSES = "geocode_responses"
PROFILE_HISTORY = "profile_history"
GRAPH_VERTICES = "graph_vertices"
GRAPH_EDGES = "graph_edges"
