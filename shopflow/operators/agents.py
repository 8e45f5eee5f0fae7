"""User-agent classification from a rules table.

Each facet (browser, os, device) is decided by the matching rule with the smallest priority; a
rule matches when its case-sensitive pattern is found anywhere in the agent. The rules table is
small configuration, so it is read once (its size is checked) and compiled into one ``CASE``
expression per facet. Classification then runs inside whole-stage code generation on every
executor, with no join, no shuffle and no Python per event.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from shopflow.functions.text import nullif_empty

FACETS = ("browser", "os", "device")
DEVICE_CLASSES = ("mobile", "tablet", "pc", "bot")


@dataclass(frozen=True)
class Rule:
    facet: str
    priority: int
    pattern: str
    family: str
    brand: str | None
    device_class: str | None
    touch: bool | None


def load_rules(rules: DataFrame, at_most: int = 5000) -> list[Rule]:
    """Read the rules table (one row per facet and priority), smallest priority first.

    Rules are configuration and are compiled into the query, so a table of more than ``at_most`` rows is
    taken for a mistake and fails.
    """
    n = rules.count()
    if n > at_most:
        raise ValueError(f"the agent rules table has {n} rows, more than the {at_most} allowed by at_most")
    rows = (rules.select("facet", "priority", "pattern", "family", "brand", "device_class", "touch")
            .dropDuplicates(["facet", "priority"]).orderBy("facet", "priority").collect())
    return [Rule(*r) for r in rows]


def _winner(agent: Column, rules: list[Rule]) -> Column:
    """Index of the first matching rule in priority order, null when none matches."""
    expr = None
    for i, r in enumerate(rules):
        cond = agent.rlike(r.pattern)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr if expr is not None else F.lit(None).cast("int")


def _pick(winner: Column, values: list) -> Column:
    expr = None
    for i, v in enumerate(values):
        if v is None:
            continue
        val = v if isinstance(v, Column) else F.lit(v)
        expr = F.when(winner == i, val) if expr is None else expr.when(winner == i, val)
    return expr if expr is not None else F.lit(None)


def _group1(agent: Column, pattern: str) -> Column:
    return F.regexp_extract(agent, pattern, 1)


def classify(df: DataFrame, rules: list[Rule], agent_col: str = "user_agent") -> DataFrame:
    """Add the twelve agent attributes for ``agent_col``.

    A facet with no matching rule gives family 'Other' and null version, brand and model. A null
    or '' agent gives null families, versions, brand and model, and false flags (never null).
    """
    agent = F.col(agent_col)
    by_facet = {f: [r for r in rules if r.facet == f] for f in FACETS}
    has_agent = nullif_empty(agent).isNotNull()
    winners = {f: F.when(has_agent, _winner(agent, by_facet[f])) for f in FACETS}
    staged = df.select("*", *[winners[f].alias(f"_w_{f}") for f in FACETS])

    def family(f):
        w = F.col(f"_w_{f}")
        return F.when(has_agent, F.coalesce(_pick(w, [r.family for r in by_facet[f]]).cast("string"),
                                            F.lit("Other")))

    def extracted(f):
        w = F.col(f"_w_{f}")
        return _pick(w, [_group1(agent, r.pattern) for r in by_facet[f]]).cast("string")

    dw = F.col("_w_device")
    device_class = _pick(dw, [r.device_class for r in by_facet["device"]]).cast("string")
    touch = _pick(dw, [r.touch for r in by_facet["device"]]).cast("boolean")
    out = staged.select(
        "*",
        family("browser").alias("browser_family"),
        extracted("browser").alias("browser_version"),
        family("os").alias("os_family"),
        F.translate(extracted("os"), "_", ".").alias("os_version"),
        family("device").alias("device_family"),
        _pick(dw, [r.brand for r in by_facet["device"]]).cast("string").alias("device_brand"),
        extracted("device").alias("device_model"),
        *[F.coalesce(device_class == c, F.lit(False)).alias(f"is_{c}") for c in ("mobile", "tablet")],
        F.coalesce(touch, F.lit(False)).alias("is_touch_capable"),
        *[F.coalesce(device_class == c, F.lit(False)).alias(f"is_{c}") for c in ("pc", "bot")],
    )
    return out.drop(*[f"_w_{f}" for f in FACETS])


def agent_rows(classified: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One agent row per event with a non-empty agent: MD5 key, raw string, twelve attributes."""
    keep = list(["partition", "offset"] if keep is None else keep)
    from shopflow.schemas import AGENT_ATTRIBUTES
    return (classified.where(F.col("user_agent").isNotNull() & (F.col("user_agent") != ""))
            .select(*keep, F.md5(F.col("user_agent")).alias("user_agent_id"),
                    F.col("user_agent").alias("user_agent_raw"), *AGENT_ATTRIBUTES))


def agent_dimension(events: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row per distinct agent string with its attributes and number of events.

    Agents are counted first (map-side combined), and only the distinct strings are classified.
    """
    named = events.where(F.col("user_agent").isNotNull() & (F.col("user_agent") != ""))
    counted = named.groupBy("user_agent").agg(F.count(F.lit(1)).alias("events"))
    rows = agent_rows(classify(counted, rules), keep=["events"])
    return rows.select(*[c for c in rows.columns if c != "events"], "events")


def device_class(classified: DataFrame) -> Column:
    """'bot', 'tablet', 'mobile' or 'pc' by the first true flag in that order, else 'other'."""
    return (F.when(F.col("is_bot"), "bot").when(F.col("is_tablet"), "tablet")
            .when(F.col("is_mobile"), "mobile").when(F.col("is_pc"), "pc").otherwise("other"))
