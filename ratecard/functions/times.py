"""Points in time as column values."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def moment(at: datetime) -> Column:
    """``at`` as written, whatever time zones the session and this process have."""
    return F.lit(at.isoformat(" ")).cast("timestamp_ntz")


def dated(destinations: DataFrame) -> DataFrame:
    """The numbering plan with ``born``: the deck that added a prefix, null for those that were always there."""
    if "born" in destinations.columns:
        return destinations
    return destinations.withColumn("born", F.lit(None).cast("struct<as_of:timestamp_ntz,deck_id:bigint>"))


def existed(as_of: str, deck_id: str = "deck_id") -> Column:
    """Whether a prefix of ``dated`` was in the plan when a deck arrived."""
    return F.col("born").isNull() | (F.col("born") < F.struct(F.col(as_of).alias("as_of"), F.col(deck_id).alias("deck_id")))
