"""How far sessions get through a row of steps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.temporal import MICROS


def session_funnels(events: DataFrame, by: Sequence[str], at: str, event: str, steps: Sequence[str], gap_seconds: int) -> DataFrame:
    """One row per session: ``by``, ``session_start`` and ``reached``, the number of ``steps`` taken in turn.

    A session ends where more than ``gap_seconds`` pass until the next event.  A step
    counts if it comes no earlier than the step before it; other events don't matter.

    Time is cut into stretches as long as the gap, whose events always belong to one
    session, so a busy key is spread over tasks.  Each stretch is summed up as the
    step that it leads to from every step that a session may enter it with.
    """
    micros, moment = gap_seconds * MICROS, F.unix_micros(at)
    step = F.array_position(F.array(*[F.lit(s) for s in steps]), F.col(event)) - 1
    move = F.when(step >= 0, F.struct(moment.alias("at"), step.alias("step")))

    def take(reached: Column, taken: Column) -> Column:
        return F.transform(reached, lambda r: F.when(r == taken["step"], r + 1).otherwise(r))

    entered = F.array(*[F.lit(i).cast("long") for i in range(len(steps))])
    stretches = events.groupBy(*by, F.floor(moment / micros).alias("stretch")).agg(
        F.min(at).alias("first"), F.max(at).alias("last"), F.aggregate(F.sort_array(F.collect_set(move)), entered, take).alias("leads_to"))

    order = Window.partitionBy(*by).orderBy("stretch")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order))
    numbered = (stretches.withColumn("begins", F.coalesce(pause > micros, F.lit(True)).cast("int"))
                .withColumn("session", F.sum("begins").over(order)))
    sessions = numbered.groupBy(*by, "session").agg(
        F.min("first").alias("session_start"), F.sort_array(F.collect_list(F.struct("stretch", "leads_to"))).alias("parts"))
    reached = F.aggregate("parts", F.lit(0).cast("long"), lambda r, part: F.coalesce(F.get(part["leads_to"], r), r))
    return sessions.select(*by, "session_start", reached.alias("reached"))
