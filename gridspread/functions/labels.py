"""Display labels for traders. Zone codes contain underscores, so labels are never parsed back into zones."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def pair_name() -> Column:
    return F.concat_ws("_", "zone_a", "zone_b")


def opportunity_name() -> Column:
    return F.concat(F.lit("spread_"), "spread_pair")


def trade_direction(spread_col: str = "spread_value") -> Column:
    """Label the trade: buy in the cheaper of ``zone_a`` and ``zone_b``, sell in the other. Null if the spread is null."""

    def format_trade(buy_col: str, sell_col: str) -> Column:
        return F.concat(F.lit("Buy "), buy_col, F.lit(", Sell "), sell_col)

    spread = F.col(spread_col)
    return (
        F.when(spread > 0, format_trade(buy_col="zone_b", sell_col="zone_a"))
        .when(spread < 0, format_trade(buy_col="zone_a", sell_col="zone_b"))
        .when(spread == 0, "No directional edge")
    )
