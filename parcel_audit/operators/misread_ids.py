"""Repair of tracking ids that were misread in one character.

Both sides are indexed by their ids with one character left out. Two ids that differ
by one replaced character are equal without it; if a character was inserted or lost,
the longer id without it is the shorter one. So an equi-join finds all candidates,
and no id is compared with every other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcel_audit.session import broadcast_if_small, work_dir

WHOLE = -1  # place of an entry from which nothing is left out


def _index(ids: DataFrame, name: str) -> DataFrame:
    """Each id as it is and without each of its characters: `name`, entry, place and character left out."""
    places = F.sequence(F.lit(WHOLE), F.length("tracking_id") - 1)
    entries = ids.select(F.col("tracking_id").alias(name), F.explode(places).alias(f"{name}_place"))
    rest = F.when(F.col(f"{name}_place") == WHOLE, F.col(name)).otherwise(
        F.concat(F.expr(f"left({name}, {name}_place)"), F.expr(f"substring({name}, {name}_place + 2)"))
    )
    left_out = F.expr(f"substring({name}, {name}_place + 1, 1)")
    return entries.select(name, f"{name}_place", left_out.alias(f"{name}_char"), rest.alias("entry"))


def repair_tracking_ids(orphans: DataFrame, scans: DataFrame) -> DataFrame:
    """The orphan lines with the number of packages their id may mean, and the package if there is only one.

    Distinct ids are matched, not lines. The index of the misread ids is broadcast
    while it is small, so the scans needn't be shuffled. The orphans are
    checkpointed, since their number decides that.
    """
    work_dir(orphans.sparkSession)
    orphans = orphans.checkpoint()
    wrong = orphans.select("tracking_id").distinct()
    misread = broadcast_if_small(_index(wrong, "misread"), wrong.agg(F.sum(F.length("tracking_id") + 1)).first()[0] or 0)
    replaced = (F.col("misread_place") == F.col("scanned_place")) & (F.col("misread_char") != F.col("scanned_char"))
    one_whole = (F.col("misread_place") == WHOLE) != (F.col("scanned_place") == WHOLE)
    both_cut = (F.col("misread_place") != WHOLE) & (F.col("scanned_place") != WHOLE)
    pairs = _index(scans.select("tracking_id").where("tracking_id is not null"), "scanned").join(misread, "entry").where(one_whole | both_cut & replaced)
    found = pairs.select("misread", "scanned").distinct().groupBy("misread").agg(F.count(F.lit(1)).alias("candidates"), F.min("scanned").alias("candidate"))
    return orphans.join(found, orphans["tracking_id"] == found["misread"], "left").select(
        "invoice_line_id",
        "tracking_id",
        "invoice_number",
        "source_channel",
        "billed_total_usd",
        F.coalesce("candidates", F.lit(0)).cast("long").alias("candidate_packages"),
        F.when(F.col("candidates") == 1, F.col("candidate")).alias("repaired_tracking_id"),
    )
