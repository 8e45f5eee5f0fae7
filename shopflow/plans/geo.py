"""Jobs locating addresses in the address-range table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from shopflow.functions.days import utc_day
from shopflow.functions.ip import ipv4_to_number
from shopflow.functions.text import strip_unicode
from shopflow.operators import behaviour as BH
from shopflow.operators import geo as G
from shopflow.plans import duck
from shopflow.plans.events import cleaned
from shopflow.session import new_work_dir
from shopflow.sources import sinks, tables

LOCATION_COLUMNS = ["country", "region", "city", "latitude", "longitude"]


def address_list(lines: DataFrame) -> DataFrame:
    """Stripped, non-blank lines of an address list; duplicates kept."""
    return lines.select(strip_unicode(F.col("value")).alias("ip")).where(F.col("ip") != "")


def ip_ranges_scan(spark: SparkSession, root: str) -> DataFrame:
    """The range table with a flag on rows that break the disjoint, ordered layout."""
    return G.range_problems(tables.ip_ranges(spark, root))


def ip_list_scan(spark: SparkSession, root: str) -> DataFrame:
    """The address list: stripped, blank lines dropped, duplicates kept."""
    return address_list(tables.ip_lines(spark, root))


def ip_to_number(spark: SparkSession, root: str) -> DataFrame:
    """Each listed address with its IPv4 number (null unless strict dotted IPv4)."""
    return address_list(tables.ip_lines(spark, root)).select("ip", ipv4_to_number(F.col("ip")).alias("number"))


def clip_ip_ranges(spark: SparkSession, root: str) -> DataFrame:
    """The range table made disjoint, keeping the later start on overlap."""
    return G.clip_ranges(tables.ip_ranges(spark, root))


def locate_addresses(lines: DataFrame, ranges: DataFrame, strict: bool = False) -> DataFrame:
    """The place of every address in an address list, one address per line."""
    return G.geolocate(address_list(lines), ranges, "ip", strict).select("ip", *LOCATION_COLUMNS)


def _locate_list(spark: SparkSession, root: str, strict: bool) -> DataFrame:
    return locate_addresses(tables.ip_lines(spark, root), tables.ip_ranges(spark, root), strict)


def geolocate(spark: SparkSession, root: str) -> DataFrame:
    """Each listed address located; a range's first address is inside it."""
    return _locate_list(spark, root, strict=False)


def geolocate_strict(spark: SparkSession, root: str) -> DataFrame:
    """Each listed address located with the candidate range starting strictly below it."""
    return _locate_list(spark, root, strict=True)


def export_locations(located: DataFrame, path: str) -> DataFrame:
    """Write located addresses as a CSV folder with a header (replacing it) and read it back."""
    sinks.write_locations_csv(located, path)
    return sinks.read_locations_csv(located.sparkSession, path)


def geo_csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Located addresses written to CSV and read back unchanged."""
    path = os.path.join(new_work_dir(spark, "locations-csv"), "locations")
    return export_locations(geolocate(spark, root), path)


def geolocate_ip_list(spark: SparkSession, root: str) -> DataFrame:
    """Read the address list, locate every address and export the result as CSV."""
    path = os.path.join(new_work_dir(spark, "ip-list-csv"), "locations")
    return export_locations(geolocate(spark, root), path)


def locate_events(clean: DataFrame, ranges: DataFrame, keep: list[str]) -> DataFrame:
    numbered = clean.select(*keep, ipv4_to_number(strip_unicode(F.col("ip"))).alias("_n"))
    return G.locate(numbered, "_n", G.prepare_ranges(ranges), row_bound=G.prepared_row_bound(ranges)).drop("_n")


def event_locations(spark: SparkSession, root: str) -> DataFrame:
    """The location of every event's address."""
    return locate_events(cleaned(spark, root, "ip"), tables.ip_ranges(spark, root),
                         ["partition", "offset"]).select("partition", "offset", *LOCATION_COLUMNS)


def country_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Events and distinct devices per country of the event address."""
    located = locate_events(cleaned(spark, root, "ip", "device_id"), tables.ip_ranges(spark, root), ["device_id"])
    return BH.traffic_by(located, "country")


def approx_distinct_devices(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct devices per day and country (HyperLogLog++, 1% relative error)."""
    located = locate_events(cleaned(spark, root, "ip", "device_id", "time_stamp"), tables.ip_ranges(spark, root),
                            ["device_id", BH.event_time_col().alias("event_time")])
    return (located.groupBy(utc_day("event_time").alias("day"), "country")
            .agg(F.approx_count_distinct("device_id", 0.01).alias("devices")))


# DuckDB statements of the results above, over the tables registered as views.

_ADDRESSES = duck.strip('"value"')

ADDRESS_LIST_SQL = f"""
SELECT ip FROM (SELECT {_ADDRESSES} AS ip FROM ip_lines) WHERE ip <> ''
"""

_OCTET = "(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])"
_NUMBER = (f"CASE WHEN regexp_full_match(ip, '{_OCTET}\\.{_OCTET}\\.{_OCTET}\\.{_OCTET}') THEN "
           "split_part(ip, '.', 1)::BIGINT * 16777216 + split_part(ip, '.', 2)::BIGINT * 65536 + "
           "split_part(ip, '.', 3)::BIGINT * 256 + split_part(ip, '.', 4)::BIGINT END")

ADDRESS_NUMBERS_SQL = f"""
SELECT ip, {_NUMBER} AS number
FROM (SELECT {_ADDRESSES} AS ip FROM ip_lines) WHERE ip <> ''
"""

# One candidate row per start: the largest end, then the least remaining columns.
_CANDIDATES = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY ip_from ORDER BY ip_to DESC, country_code COLLATE "C",
         country_name COLLATE "C", region_name COLLATE "C", city_name COLLATE "C", latitude, longitude) AS rn
  FROM ip_ranges {where}) WHERE rn = 1
"""


def _locate_sql(strict: bool) -> str:
    cond = "a.number > c.ip_from" if strict else "a.number >= c.ip_from"
    return f"""
WITH a AS (SELECT ip, {_NUMBER} AS number FROM (SELECT {_ADDRESSES} AS ip FROM ip_lines) WHERE ip <> ''),
c AS ({_CANDIDATES.format(where="")})
SELECT a.ip,
       CASE WHEN a.number <= c.ip_to THEN c.country_name END AS country,
       CASE WHEN a.number <= c.ip_to THEN c.region_name END AS region,
       CASE WHEN a.number <= c.ip_to THEN c.city_name END AS city,
       CASE WHEN a.number <= c.ip_to THEN c.latitude END AS latitude,
       CASE WHEN a.number <= c.ip_to THEN c.longitude END AS longitude
FROM a ASOF LEFT JOIN c ON {cond}
"""


LOCATED_ADDRESSES_SQL = _locate_sql(strict=False)
LOCATED_ADDRESSES_STRICT_SQL = _locate_sql(strict=True)

CLIPPED_RANGES_SQL = f"""
WITH c AS ({_CANDIDATES.format(where="WHERE ip_from <= ip_to")})
SELECT ip_from,
       CASE WHEN lead(ip_from) OVER (ORDER BY ip_from) IS NOT NULL
             AND ip_to >= lead(ip_from) OVER (ORDER BY ip_from) - 1
            THEN lead(ip_from) OVER (ORDER BY ip_from) - 1 ELSE ip_to END AS ip_to,
       country_code, country_name, region_name, city_name, latitude, longitude
FROM c
"""

RANGE_PROBLEMS_SQL = """
WITH s AS (SELECT ip_from, count(*) AS n FROM ip_ranges GROUP BY ip_from),
g AS (SELECT ip_from, max(ip_to) AS max_to FROM ip_ranges WHERE ip_from <= ip_to GROUP BY ip_from),
l AS (SELECT ip_from, lead(ip_from) OVER (ORDER BY ip_from) AS next_from,
             max(max_to) OVER (ORDER BY ip_from ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
      FROM g)
SELECT r.ip_from, r.ip_to, r.country_code, r.city_name,
       CASE WHEN r.ip_from > r.ip_to THEN 'reversed'
            WHEN least(r.ip_from, r.ip_to) < 0 OR greatest(r.ip_from, r.ip_to) > 4294967295 THEN 'outside'
            WHEN s.n > 1 THEN 'same_start'
            WHEN l.prev_max >= r.ip_from OR l.next_from <= r.ip_to THEN 'overlap' END AS problem
FROM ip_ranges r JOIN s USING (ip_from) LEFT JOIN l USING (ip_from)
"""

# Events located by their stripped address (inclusive start), one row per message.
_EVENT_LOCATIONS_CTE = f"""{duck.MESSAGES_CTE},
ev AS (SELECT "partition", "offset", "timestamp", {duck.integer("time_stamp")} AS ts,
              {duck.clean_text("device_id")} AS device_id, {duck.clean_text("ip")} AS raw_ip FROM msg),
a AS (SELECT *, {_NUMBER} AS number FROM (SELECT *, {duck.strip("raw_ip")} AS ip FROM ev)),
c AS ({_CANDIDATES.format(where="")}),
located AS (
  SELECT a."partition", a."offset", a."timestamp", a.ts, a.device_id,
         CASE WHEN a.number <= c.ip_to THEN c.country_name END AS country,
         CASE WHEN a.number <= c.ip_to THEN c.region_name END AS region,
         CASE WHEN a.number <= c.ip_to THEN c.city_name END AS city,
         CASE WHEN a.number <= c.ip_to THEN c.latitude END AS latitude,
         CASE WHEN a.number <= c.ip_to THEN c.longitude END AS longitude
  FROM a ASOF LEFT JOIN c ON a.number >= c.ip_from)"""

EVENT_LOCATIONS_SQL = f"""
WITH {_EVENT_LOCATIONS_CTE}
SELECT "partition", "offset", country, region, city, latitude, longitude FROM located
"""

COUNTRY_TRAFFIC_SQL = f"""
WITH {_EVENT_LOCATIONS_CTE}
SELECT country, count(*) AS events, count(DISTINCT device_id) AS devices FROM located GROUP BY country
"""

DEVICES_BY_DAY_AND_COUNTRY_SQL = f"""
WITH {_EVENT_LOCATIONS_CTE}
SELECT CAST({duck.event_time()} AS DATE) AS day, country, count(DISTINCT device_id) AS devices
FROM located GROUP BY ALL
"""
