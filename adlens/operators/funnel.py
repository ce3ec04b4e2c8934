"""The funnel report: nine additive measures per group of ad events.

``funnel(events, keys, rules)`` groups by any key columns and sums request,
impression, click, bid and win indicators plus spend and cost.  Two rule sets
exist because the two historical reports disagree:

* ``strict`` - requests need processnode in (1, 2, 3) / (2, 3) / 3; wins and
  money need a bid, a win and a non-zero order.
* ``threshold`` - requests need processnode >= 1 / 2 / 3; wins ignore the bid
  flag; spend and cost count every paid win, whatever the order id.

NULL numbers read as 0 and every key value (NULL included) is its own group.
The plan is one hash aggregate with a map-side partial step, so one shuffle
of at most (groups x tasks) rows whatever the event volume or key skew.
Money is summed first and divided by 1000 once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEASURES = [
    "raw_requests", "valid_requests", "ad_requests", "impressions",
    "clicks", "bids", "wins", "spend", "cost",
]
COUNT_MEASURES = MEASURES[:7]
MONEY_MEASURES = MEASURES[7:]


def _n(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0))


def measure_conditions(rules: str = "strict") -> dict[str, Column]:
    """Per-row boolean conditions of each measure."""
    mode, node = _n("requestmode"), _n("processnode")
    effective, billing = _n("iseffective") == 1, _n("isbilling") == 1
    bid, win, order = _n("isbid") == 1, _n("iswin") == 1, _n("adorderid") != 0
    paid = effective & billing
    request = mode == 1
    if rules == "strict":
        wins = paid & bid & win & order
        conds = {
            "raw_requests": request & node.isin(1, 2, 3),
            "valid_requests": request & node.isin(2, 3),
            "ad_requests": request & (node == 3),
            "wins": wins,
            "money": wins,
        }
    elif rules == "threshold":
        conds = {
            "raw_requests": request & (node >= 1),
            "valid_requests": request & (node >= 2),
            "ad_requests": request & (node >= 3),
            "wins": paid & win & order,
            "money": paid & win,
        }
    else:
        raise ValueError(f"unknown funnel rules: {rules!r}")
    conds["impressions"] = (mode == 2) & effective
    conds["clicks"] = (mode == 3) & effective
    conds["bids"] = paid & bid
    return conds


def funnel_aggregates(rules: str = "strict") -> list[Column]:
    """The nine measure aggregates of a rule set."""
    c = measure_conditions(rules)
    out = [F.count_if(c[m]).alias(m) for m in COUNT_MEASURES]
    out.append((F.sum(F.when(c["money"], _n("winprice")).otherwise(0.0)) / 1000.0).alias("spend"))
    out.append((F.sum(F.when(c["money"], _n("adpayment")).otherwise(0.0)) / 1000.0).alias("cost"))
    return out


def funnel(events: DataFrame, keys: list, rules: str = "strict") -> DataFrame:
    """Funnel report keyed by ``keys`` (names or aliased Columns)."""
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return events.groupBy(*key_cols).agg(*funnel_aggregates(rules))


def funnel_partials(events: DataFrame, keys: list, rules: str = "strict") -> DataFrame:
    """Funnel rows with money kept in raw units, for later re-keying."""
    c = measure_conditions(rules)
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    aggs = [F.count_if(c[m]).alias(m) for m in COUNT_MEASURES]
    aggs.append(F.sum(F.when(c["money"], _n("winprice")).otherwise(0.0)).alias("spend_units"))
    aggs.append(F.sum(F.when(c["money"], _n("adpayment")).otherwise(0.0)).alias("cost_units"))
    return events.groupBy(*key_cols).agg(*aggs)


def finish_partials(partial: DataFrame, keys: list[str]) -> DataFrame:
    """Sum raw-unit partials onto ``keys`` and convert money once."""
    return partial.groupBy(*keys).agg(
        *[F.sum(m).alias(m) for m in COUNT_MEASURES],
        (F.sum("spend_units") / 1000.0).alias("spend"),
        (F.sum("cost_units") / 1000.0).alias("cost"),
    )


def funnel_sql(key_select: str, key_group: str, rules: str = "strict", table: str = "bid_events") -> str:
    """The same report as SQL text, for checking against another engine."""
    def n(c: str) -> str:
        return f"coalesce({c}, 0)"

    paid = f"{n('iseffective')} = 1 AND {n('isbilling')} = 1"
    if rules == "strict":
        raw = f"{n('requestmode')} = 1 AND {n('processnode')} IN (1, 2, 3)"
        valid = f"{n('requestmode')} = 1 AND {n('processnode')} IN (2, 3)"
        adr = f"{n('requestmode')} = 1 AND {n('processnode')} = 3"
        wins = f"{paid} AND {n('isbid')} = 1 AND {n('iswin')} = 1 AND {n('adorderid')} <> 0"
        money = wins
    else:
        raw = f"{n('requestmode')} = 1 AND {n('processnode')} >= 1"
        valid = f"{n('requestmode')} = 1 AND {n('processnode')} >= 2"
        adr = f"{n('requestmode')} = 1 AND {n('processnode')} >= 3"
        wins = f"{paid} AND {n('iswin')} = 1 AND {n('adorderid')} <> 0"
        money = f"{paid} AND {n('iswin')} = 1"

    def cnt(cond: str) -> str:
        return f"CAST(sum(CASE WHEN {cond} THEN 1 ELSE 0 END) AS BIGINT)"

    return f"""
SELECT {key_select},
  {cnt(raw)} AS raw_requests,
  {cnt(valid)} AS valid_requests,
  {cnt(adr)} AS ad_requests,
  {cnt(f"{n('requestmode')} = 2 AND {n('iseffective')} = 1")} AS impressions,
  {cnt(f"{n('requestmode')} = 3 AND {n('iseffective')} = 1")} AS clicks,
  {cnt(f"{paid} AND {n('isbid')} = 1")} AS bids,
  {cnt(wins)} AS wins,
  CAST(sum(CASE WHEN {money} THEN {n('winprice')} ELSE 0 END) AS DOUBLE) / 1000 AS spend,
  CAST(sum(CASE WHEN {money} THEN {n('adpayment')} ELSE 0 END) AS DOUBLE) / 1000 AS cost
FROM {table}
GROUP BY {key_group}
"""
