"""Plain-Python versions of the jobs, written for clarity instead of speed.

They read the same Parquet files with pyarrow and compute results row by row, so the Spark jobs
can be checked against an independent implementation on small tables.
"""

from __future__ import annotations

import bisect
import hashlib
import json
import os
import re
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from decimal import Decimal, InvalidOperation

import pyarrow.parquet as pq

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1
# Unicode White_Space characters.
WS = "".join(chr(c) for c in [9, 10, 11, 12, 13, 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                                0x2028, 0x2029, 0x202F, 0x205F, 0x3000])

S, I, B = "s", "i", "b"
CART_OPTION = [("option_id", I), ("option_label", S), ("value_id", I), ("value_label", S)]
CART_ITEM = [("amount", I), ("currency", S), ("option", ("list", CART_OPTION)), ("price", S), ("product_id", I)]
PAGE_OPTION = [(n, S) for n in ["Kollektion", "alloy", "category id", "diamond", "finish", "kollektion_id",
                                 "option_id", "option_label", "pearlcolor", "price", "quality", "quality_label",
                                 "shapediamond", "stone", "value_id", "value_label"]]
EVENT = [("api_version", S), ("cart_products", ("list", CART_ITEM)), ("cat_id", S), ("collect_id", S),
         ("collection", S), ("currency", S), ("current_url", S), ("device_id", S), ("email_address", S),
         ("ip", S), ("is_paypal", B), ("key_search", S), ("local_time", S), ("option", ("list", PAGE_OPTION)),
         ("order_id", I), ("price", S), ("product_id", S), ("recommendation", B),
         ("recommendation_clicked_position", I), ("recommendation_product_id", S),
         ("recommendation_product_position", S), ("referrer_url", S), ("resolution", S),
         ("show_recommendation", S), ("store_id", S), ("time_stamp", I), ("user_agent", S), ("user_id_db", S),
         ("utm_medium", B), ("utm_source", B), ("viewing_product_id", S)]


def read(root: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


def _convert(v, t):
    if v is None:
        return None
    if t == S:
        if isinstance(v, str):
            return v
        if isinstance(v, bool):
            return "true" if v else "false"
        return json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    if t == I:
        if isinstance(v, int) and not isinstance(v, bool) and INT_MIN <= v <= INT_MAX:
            return v
        return None
    if t == B:
        return v if isinstance(v, bool) else None
    kind, fields = t
    if not isinstance(v, list):
        return None
    out = []
    for e in v:
        if e is None:
            out.append(None)
        elif isinstance(e, dict):
            out.append({n: _convert(e.get(n), ft) for n, ft in fields})
        else:
            return None
    return out


def parse(value: bytes | None) -> dict:
    empty = {n: None for n, _ in EVENT}
    if not value:
        return empty
    try:
        obj = json.loads(value.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return empty
    if not isinstance(obj, dict):
        return empty
    return {n: _convert(obj.get(n), t) for n, t in EVENT}


def _nz(s):
    return None if s == "" else s


def _clean_list(lst, fields):
    if lst is None:
        return None
    out = []
    for e in lst:
        if e is None:
            continue
        c = {}
        for n, t in fields:
            v = e[n]
            if t == S:
                v = _nz(v)
            elif isinstance(t, tuple):
                v = _clean_list(v, t[1])
            c[n] = v
        if any(x is not None for x in c.values()):
            out.append(c)
    return out or None


def clean(ev: dict) -> dict:
    out = {}
    for n, t in EVENT:
        v = ev[n]
        if t == S:
            v = _nz(v)
        elif isinstance(t, tuple):
            v = _clean_list(v, t[1])
        out[n] = v
    return out


def messages(root: str) -> list[dict]:
    rows = read(root, "shop_messages")
    for r in rows:
        r["event"] = parse(r["value"])
        r["clean"] = clean(r["event"])
    return rows


def read_id(text):
    if text is None or not re.fullmatch(r"[0-9]+", text):
        return None
    v = int(text)
    return v if v < 2 ** 63 else None


def mentions(msgs) -> list[dict]:
    out = []
    for m in msgs:
        e = m["clean"]
        url = e["current_url"]
        if url is None:
            continue
        if e["cart_products"] is not None:
            for pos, it in enumerate(e["cart_products"]):
                pid = it["product_id"]
                if pid is None or pid == 0:
                    continue
                out.append(dict(partition=m["partition"], offset=m["offset"], timestamp=m["timestamp"], pos=pos,
                                product_id_text=str(pid), product_id=read_id(str(pid)), current_url=url))
        elif e["product_id"] is not None:
            t = e["product_id"]
            out.append(dict(partition=m["partition"], offset=m["offset"], timestamp=m["timestamp"], pos=0,
                            product_id_text=t, product_id=read_id(t), current_url=url))
    return out


def discovery(msgs) -> dict:
    best = {}
    for m in mentions(msgs):
        if m["product_id"] is None:
            continue
        k = (m["timestamp"], m["partition"], m["offset"], m["pos"])
        cur = best.get(m["product_id"])
        if cur is None or k > cur[0]:
            best[m["product_id"]] = (k, m["current_url"])
    return {pid: url for pid, (k, url) in best.items()}


def strip(s):
    return s.strip(WS)


_OCT = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])"


def ip_number(s):
    if s is None:
        return None
    m = re.fullmatch(r"\.".join([_OCT] * 4), s)
    if not m:
        return None
    a, b, c, d = (int(x) for x in m.groups())
    return a * 16777216 + b * 65536 + c * 256 + d


class RangeIndex:
    """Greatest start at or below (or strictly below) the address, then the end check."""

    def __init__(self, ranges):
        best = {}
        for r in ranges:
            k = (-r["ip_to"], r["country_code"], r["country_name"], r["region_name"], r["city_name"],
                 r["latitude"], r["longitude"])
            if r["ip_from"] not in best or k < best[r["ip_from"]][0]:
                best[r["ip_from"]] = (k, r)
        self.starts = sorted(best)
        self.rows = [best[s][1] for s in self.starts]

    def find(self, x, strict=False):
        if x is None:
            return None
        i = (bisect.bisect_left(self.starts, x) if strict else bisect.bisect_right(self.starts, x)) - 1
        if i < 0:
            return None
        r = self.rows[i]
        return r if x <= r["ip_to"] else None


def located(r):
    if r is None:
        return (None, None, None, None, None)
    return (r["country_name"], r["region_name"], r["city_name"], r["latitude"], r["longitude"])


def event_time(m):
    ts = m["clean"]["time_stamp"]
    if ts is not None:
        return datetime.fromtimestamp(ts, tz=timezone.utc)
    return m["timestamp"]


def sessions(msgs, gap=1800):
    per = defaultdict(list)
    for m in msgs:
        e = m["clean"]
        if e["device_id"] is None:
            continue
        per[e["device_id"]].append((event_time(m), m["partition"], m["offset"], e["order_id"] is not None))
    out = {}
    for dev, evs in per.items():
        evs.sort()
        idx = 0
        prev = None
        for t, p, o, is_order in evs:
            if prev is None or (t - prev) > timedelta(seconds=gap):
                idx += 1
                out[(dev, idx)] = [t, t, 0, 0]
            s = out[(dev, idx)]
            s[1] = t
            s[2] += 1
            s[3] += int(is_order)
            prev = t
    return out


def parse_price(text):
    if text is None:
        return None
    s = re.sub("[ \u00a0\u202f'\u2019]", "", text)
    if not re.fullmatch(r"[0-9]+([.,][0-9]+)*", s):
        return None
    digits = re.sub("[.,]", "", s)
    if re.search(r"[.,][0-9]{2}$", s):
        digits = digits[:-2] + "." + digits[-2:]
    try:
        d = Decimal(digits).quantize(Decimal("0.01"))
    except InvalidOperation:
        return None
    return d if abs(d) < Decimal(10) ** 16 else None


def _cur(s):
    if s is None:
        return None
    s = strip(s).upper()
    return s or None


def order_lines(msgs):
    first = {}
    for m in msgs:
        e = m["clean"]
        if e["order_id"] is None:
            continue
        k = (m["timestamp"], m["partition"], m["offset"])
        if e["order_id"] not in first or k < first[e["order_id"]][0]:
            first[e["order_id"]] = (k, m)
    lines = []
    for oid, (_, m) in first.items():
        e = m["clean"]
        for pos, it in enumerate(e["cart_products"] or []):
            price = parse_price(it["price"])
            amount = it["amount"]
            et = event_time(m)
            lines.append(dict(order_id=oid, pos=pos, partition=m["partition"], offset=m["offset"], event_time=et,
                              order_date=et.date(), customer=e["user_id_db"] or e["device_id"],
                              store_id=e["store_id"], product_id=it["product_id"], amount=amount,
                              currency=_cur(it["currency"]) or _cur(e["currency"]), price=price,
                              revenue=None if price is None or amount is None else price * amount,
                              is_paypal=e["is_paypal"], price_text=it["price"], options=it["option"],
                              ip=e["ip"], user_agent=e["user_agent"]))
    return lines


def md5(s):
    return hashlib.md5(s.encode("utf-8")).hexdigest()


def classify(agent, rules):
    """Twelve attributes of an agent by the rules (Python regex; the rule patterns use only
    syntax that means the same in Java)."""
    if agent is None or agent == "":
        return dict(browser_family=None, browser_version=None, os_family=None, os_version=None,
                    device_family=None, device_brand=None, device_model=None, is_mobile=False,
                    is_tablet=False, is_touch_capable=False, is_pc=False, is_bot=False)
    win = {}
    for facet in ("browser", "os", "device"):
        cands = sorted((r for r in rules if r["facet"] == facet), key=lambda r: r["priority"])
        win[facet] = None
        for r in cands:
            m = re.search(r["pattern"], agent)
            if m:
                win[facet] = (r, m.group(1) if m.re.groups >= 1 and m.group(1) is not None else "")
                break

    def fam(f):
        return win[f][0]["family"] if win[f] else "Other"

    dev = win["device"][0] if win["device"] else None
    cls = dev["device_class"] if dev else None
    return dict(browser_family=fam("browser"), browser_version=win["browser"][1] if win["browser"] else None,
                os_family=fam("os"), os_version=win["os"][1].replace("_", ".") if win["os"] else None,
                device_family=fam("device"), device_brand=dev["brand"] if dev else None,
                device_model=win["device"][1] if win["device"] else None,
                is_mobile=cls == "mobile", is_tablet=cls == "tablet",
                is_touch_capable=bool(dev["touch"]) if dev and dev["touch"] is not None else False,
                is_pc=cls == "pc", is_bot=cls == "bot")
