"""How the bookings of flights change from drop to drop."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def booking_changes(stage: DataFrame) -> DataFrame:
    """Tickets added to, removed from or repriced on a flight between two drops that list it.

    A drop without the flight says nothing about its tickets, so each drop is compared
    with the one before it that lists the flight, and the first with no tickets at all.
    A ticket with several amounts in one drop counts with the smallest text.

    A ticket's amounts by day travel in one row, as do the days on which a flight is
    listed. Both have at most one entry a drop, however many tickets a flight has.
    """
    booked = stage.where(F.col("ticket_no").isNotNull() & F.col("flight_id").isNotNull())
    amounts = booked.groupBy("flight_id", "ticket_no", "drop_date").agg(F.min("amount").alias("amount"))
    tickets = amounts.groupBy("flight_id", "ticket_no").agg(
        F.map_from_entries(F.collect_list(F.struct("drop_date", "amount"))).alias("amounts")
    )
    listed = booked.groupBy("flight_id").agg(F.array_sort(F.collect_set("drop_date")).alias("days"))

    def step(day, i):
        before = F.get("days", i - 1)
        was = F.coalesce(F.map_contains_key("amounts", before), F.lit(False))
        now = F.map_contains_key("amounts", day)
        old, new = F.try_element_at("amounts", before), F.try_element_at("amounts", day)
        change = F.when(now & ~was, "added").when(was & ~now, "removed").when(was & ~old.eqNullSafe(new), "repriced")
        return F.struct(day.alias("drop_date"), change.alias("change"), old.alias("old_amount"), new.alias("new_amount"))

    steps = tickets.join(listed, "flight_id").select("flight_id", "ticket_no", F.inline(F.transform("days", step)))
    return steps.where(F.col("change").isNotNull())
