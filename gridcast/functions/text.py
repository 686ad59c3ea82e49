"""Text columns: alert messages, event narratives, market scenarios and prompts."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from gridcast.functions.timefns import fmt


def fmt_or_na(x: Column, d: int) -> Column:
    """``x`` with ``d`` decimals, or 'n/a' when it is NULL."""
    return F.coalesce(fmt(x, d), F.lit("n/a"))


def grid_alert_message() -> Column:
    """Message of a grid alert row (local_time, kind, z_score, residual_load, total_renewable)."""
    shock = F.concat(
        F.lit("SUPPLY SHOCK at "), F.col("local_time"), F.lit(": residual load z-score "),
        fmt_or_na(F.col("z_score"), 2), F.lit(", residual load "), fmt_or_na(F.col("residual_load"), 0),
        F.lit(" MW, renewables "), fmt_or_na(F.col("total_renewable"), 0), F.lit(" MW"))
    over = F.concat(
        F.lit("OVERSUPPLY at "), F.col("local_time"), F.lit(": residual load z-score "),
        fmt_or_na(F.col("z_score"), 2), F.lit(", renewables "), fmt_or_na(F.col("total_renewable"), 0),
        F.lit(" MW"))
    return F.when(F.col("kind") == "supply_shock", shock).otherwise(over)


def trade_alert_message() -> Column:
    """Message of a trade alert (delivery_block, entry_price, predicted_exit, spread_value)."""
    return F.concat(
        F.lit("BUY 10 MWh for delivery "), F.col("delivery_block"), F.lit(": entry "),
        fmt_or_na(F.col("entry_price"), 2), F.lit(" EUR/MWh, predicted exit "), fmt_or_na(F.col("predicted_exit"), 2),
        F.lit(" EUR/MWh, expected spread value "), fmt_or_na(F.col("spread_value"), 2), F.lit(" EUR"))


def event_narrative(local_ts: Column) -> Column:
    """The fixed narrative of an extreme price event (2 decimals; penetration in % with 1)."""
    q = F.coalesce(fmt(F.col("renewable_penetration") * 100, 1), F.lit("nan"))
    return F.concat(
        F.lit("On "), F.date_format(local_ts, "yyyy-MM-dd HH:mm:ss"),
        F.lit(", the German electricity price hit "), fmt(F.col("price_eur_mwh"), 2),
        F.lit(" EUR/MWh. Total renewable generation was "), fmt(F.col("total_renewable"), 2),
        F.lit(" MW against a grid load of "),
        fmt(F.col("total_renewable") + F.col("residual_load"), 2),
        F.lit(" MW. The overall renewable penetration was "), q, F.lit("%."))
