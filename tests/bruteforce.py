"""Plain-Python statements of the job semantics, used as independent checks.

They read the same Parquet tables with pyarrow and work row by row, so they
are slow and only meant for the small test tables.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

WS = set("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f   　") | {
    chr(c) for c in range(0x2000, 0x200B) if c != 0x2007
}
ID_COLUMNS = [
    ("imei", "IM"), ("mac", "MC"), ("idfa", "ID"), ("openudid", "OD"), ("androidid", "AD"),
    ("imeimd5", "IM"), ("macmd5", "MC"), ("idfamd5", "ID"), ("openudidmd5", "OD"), ("androididmd5", "AD"),
    ("imeisha1", "IM"), ("macsha1", "MC"), ("idfasha1", "ID"), ("openudidsha1", "OD"), ("androididsha1", "AD"),
]
NO_ID = "其他"
ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def blank(s) -> bool:
    return s is None or all(ch in WS for ch in s)


def ids_of(r: dict) -> list[str]:
    return [p + r[c] for c, p in ID_COLUMNS if not blank(r.get(c))]


def user_of(r: dict) -> str:
    ids = ids_of(r)
    return ids[0] if ids else NO_ID


def num(v, default=0):
    return default if v is None else v


def dictionary(data_dir: str) -> dict:
    best = {}
    for r in rows(data_dir, "app_dictionary"):
        f = re.split(r"[ \t\n\x0b\x0c\r]", r["line"])
        if len(f) >= 5:
            k = f[4]
            if k not in best or r["line_no"] > best[k][0]:
                best[k] = (r["line_no"], f[1])
    return {k: v[1] for k, v in best.items()}


def app_of(r: dict, d: dict):
    if not blank(r.get("appname")):
        return r["appname"]
    return d.get(r["appid"])


def utf16_len(s: str) -> int:
    return len(s.encode("utf-16-be")) // 2


def parse_coord(s):
    if s is None:
        return None
    m = re.fullmatch(r"[\x00-\x20]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\x00-\x20]*", s)
    return float(m.group(1)) if m else None


def geohash(lon: float, lat: float) -> str:
    lo_lon, hi_lon, lo_lat, hi_lat = -180.0, 180.0, -90.0, 90.0
    bits = []
    for i in range(30):
        if i % 2 == 0:
            mid = (lo_lon + hi_lon) / 2
            if lon >= mid:
                bits.append(1)
                lo_lon = mid
            else:
                bits.append(0)
                hi_lon = mid
        else:
            mid = (lo_lat + hi_lat) / 2
            if lat >= mid:
                bits.append(1)
                lo_lat = mid
            else:
                bits.append(0)
                hi_lat = mid
    return "".join(ALPHABET[int("".join(map(str, bits[j:j + 5])), 2)] for j in range(0, 30, 5))


def cell_of(r: dict):
    lon, lat = parse_coord(r.get("long")), parse_coord(r.get("lat"))
    if lon is None or lat is None or math.isnan(lon) or math.isnan(lat):
        return None
    if 73 <= lon <= 136 and 3 <= lat <= 53:
        return geohash(lon, lat)
    return None


def cells(data_dir: str) -> dict:
    return {r["geohash"]: r["areas"] for r in rows(data_dir, "geo_cells")}


def stopwords(data_dir: str) -> set:
    return {r["word"] for r in rows(data_dir, "stopwords")}


def event_tags(r: dict, d: dict, stop: set, cache: dict | None, families=None) -> list[str]:
    fam = families or {"ad_slot", "channel", "app", "device", "keyword", "region", "business_area"}
    out = []
    if "ad_slot" in fam:
        t = r.get("adspacetype")
        if t is not None and t > 0:
            out.append("LC%02d" % t)
        if not blank(r.get("adspacetypename")):
            out.append("LN" + r["adspacetypename"])
    if "channel" in fam:
        out.append("CN" + str(num(r.get("adplatformproviderid"))))
    if "app" in fam:
        a = app_of(r, d)
        out.append("APP" + (a if a is not None else NO_ID))
    if "device" in fam:
        out.append({1: "D00010001", 2: "D00010002", 3: "D00010003"}.get(num(r.get("client")), "D00010004"))
        out.append({"Wifi": "D00020001", "4G": "D00020002", "3G": "D00020003", "2G": "D00020004"}.get(
            r.get("networkmannername") or "", "D00020005"))
        out.append({"移动": "D00030001", "联通": "D00030002", "电信": "D00030003"}.get(r.get("ispname") or "", "D00030004"))
    if "keyword" in fam and r.get("keywords") is not None:
        for tok in r["keywords"].split("|"):
            if 3 <= utf16_len(tok) <= 8 and tok not in stop:
                out.append("K" + tok)
    if "region" in fam:
        if not blank(r.get("provincename")):
            out.append("ZP" + r["provincename"])
        if not blank(r.get("cityname")):
            out.append("ZC" + r["cityname"])
    if "business_area" in fam:
        c = cell_of(r)
        if c is not None and cache is not None and c in cache:
            out.extend(n for n in cache[c].split(",") if not blank(n))
    return out


def profiles(data_dir: str, families=None) -> Counter:
    d, stop, cache = dictionary(data_dir), stopwords(data_dir), cells(data_dir)
    c = Counter()
    for r in rows(data_dir, "ad_events"):
        u = user_of(r)
        for t in event_tags(r, d, stop, cache, families):
            c[(u, t)] += 1
    return c


class UnionFind:
    def __init__(self):
        self.parent = {}

    def find(self, x):
        self.parent.setdefault(x, x)
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def union(self, a, b):
        ra, rb = self.find(a), self.find(b)
        if ra != rb:
            self.parent[max(ra, rb, key=_key)] = min(ra, rb, key=_key)


def _key(x):
    return x.encode("utf-8") if isinstance(x, str) else x


def components(pairs, nodes=()) -> dict:
    uf = UnionFind()
    for n in nodes:
        uf.find(n)
    for a, b in pairs:
        uf.union(a, b)
    return {n: uf.find(n) for n in list(uf.parent)}


def identity_labels(data_dir: str) -> dict:
    pairs = []
    for r in rows(data_dir, "ad_events"):
        ids = list(dict.fromkeys(ids_of(r)))
        for i in ids:
            pairs.append((ids[0], i))
    return components(pairs)


def response_parts(text: str):
    """(parsed, status, pois list, area names) of one response, or None parts."""
    try:
        doc = json.loads(text)
    except Exception:
        return False, None, [], []
    if not isinstance(doc, dict):
        return False, None, [], []
    st = doc.get("status", 0)
    try:
        status = int(st) if not isinstance(st, bool) and st is not None else 0
        if isinstance(st, float) and not st.is_integer():
            status = None
    except (TypeError, ValueError):
        status = None
    reg = doc.get("regeocode")
    pois = reg.get("pois") if isinstance(reg, dict) else None
    pois = pois if isinstance(pois, list) else []
    ac = reg.get("addressComponent") if isinstance(reg, dict) else None
    areas = ac.get("businessAreas") if isinstance(ac, dict) else None
    areas = areas if isinstance(areas, list) else []
    names = [a["name"] for a in areas if isinstance(a, dict) and isinstance(a.get("name"), str) and not blank(a["name"])]
    return True, status, pois, names


def json_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def poi_list(data_dir: str) -> list[tuple]:
    out = []
    for r in rows(data_dir, "geocode_responses"):
        parsed, status, pois, _ = response_parts(r["response"])
        if not parsed or not status or not pois:
            continue
        for p in pois:
            if isinstance(p, dict):
                out.append((r["lon"], r["lat"], json_text(p.get("businessarea")), p.get("type", None)))
    return out


def type_tokens(t) -> list[str]:
    if t is None:
        return []
    if isinstance(t, str):
        return [x for x in t.split(";") if x != ""]
    return [json_text(t)]
