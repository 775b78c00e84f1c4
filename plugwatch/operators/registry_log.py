"""Applying registry change requests one after another, without replaying them in one task.

What a request does depends on the requests before it: a name is free again
once its room is deleted, and a new id follows the largest id left at that
time, so the id of a deleted room may be given out again.  The log is settled
as a fixed point instead.  From an assumption about which additions were
accepted and which ids they got follows how long each entry lived, and from
that again what was accepted.  Every round settles at least the earliest open
request, and usually all but those that build on one another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plugwatch.operators.numbering import number_in_order
from plugwatch.operators.registry import BLANK_TEXT, CONNECTIONS, ROLES, numeric_id
from plugwatch.schemas import DEVICE_FIELDS
from plugwatch.session import written_once

# The place in the log of what never happens.
NEVER = 1 << 62
ALL_ROOMS = "all"


def _next_place(rows: DataFrame, events: DataFrame, keys: list[str], out: str) -> DataFrame:
    """``rows`` with ``out``: the first place in ``events`` (keys, at) after ``at`` under the same keys."""
    marked = rows.withColumn("_event", F.lit(None).cast("long")).unionByName(
        events.select(*keys, "at", F.col("at").alias("_event")), allowMissingColumns=True)
    after = Window.partitionBy(*keys).orderBy("at").rowsBetween(1, Window.unboundedFollowing)
    return (marked.withColumn(out, F.coalesce(F.min("_event").over(after), F.lit(NEVER)))
            .where("_event is null").drop("_event"))


def _new_ids(entries: DataFrame) -> DataFrame:
    """``entries`` with ``new_id``: one more than the largest id among those that lived when each was added.

    An added id is larger than all that lived then, so the largest one belongs
    to the latest entry still alive.  ``above`` starts at the entry before and
    jumps over dead ones; ids then follow by counting up along it.
    """
    steps = written_once(entries.select(
        "place", "at", "died", "group", "number", (F.col("place") - 1).alias("above"), F.lit(1).cast("long").alias("steps")), "entry-order")
    target = ["place", "died", "group", "number", "above", "at", "steps"]

    def with_target(rows: DataFrame) -> DataFrame:
        return rows.join(rows.select(*[F.col(c).alias(f"t_{c}") for c in target]), F.col("above") == F.col("t_place"), "left")

    while True:
        foreign = F.col("t_place").isNull() | ~F.col("group").eqNullSafe(F.col("t_group"))
        dead = (F.col("t_died") <= F.col("at")) | ((F.col("t_at") == 0) & F.col("t_number").isNull())
        moved = with_target(steps).withColumn("moved", F.col("above").isNotNull() & (foreign | dead))
        moved = written_once(moved.withColumn("above", F.when(foreign, None).when(dead, F.col("t_above")).otherwise(F.col("above")))
                             .select(*steps.columns, "moved"), "entry-order")
        steps = moved.drop("moved")
        if moved.where("moved").isEmpty():
            break
    while not steps.where("number is null and at > 0").isEmpty():
        open_ = F.col("number").isNull() & (F.col("at") > 0)
        found = F.when(F.col("above").isNull(), F.col("steps")).otherwise(F.col("t_number") + F.col("steps"))
        steps = written_once(with_target(steps).select(
            "place", "at", "died", "group", F.when(open_, found).otherwise(F.col("number")).cast("decimal(38,0)").alias("number"),
            F.when(open_, F.col("t_above")).otherwise(F.col("above")).alias("above"),
            F.when(open_, F.col("steps") + F.coalesce("t_steps", F.lit(0))).otherwise(F.col("steps")).alias("steps")), "entry-ids")
    return entries.join(steps.select("place", F.col("number").cast("string").alias("new_id")), "place")


def settle(existing: DataFrame, additions: DataFrame, deletions: DataFrame, clearings: DataFrame | None = None) -> DataFrame:
    """The entries of a log: ``group``, ``id``, ``name``, ``item``, ``at``, ``accepted`` and ``died``.

    ``existing`` has ``group``, ``id``, ``name`` and ``item``; ``additions``
    the same without ``id`` and with their place ``at`` (1 or more).
    ``deletions`` (``group``, ``id``, ``at``) end all entries of an id,
    ``clearings`` (``group``, ``at``) all of a group.  An addition is accepted
    if no living entry of its group has its ``name``.
    """
    unknown = F.lit(None).cast("string")
    entries = existing.select("group", "id", "name", "item", F.lit(0).cast("long").alias("at")).union(
        additions.select("group", unknown, "name", "item", F.col("at").cast("long")))
    entries = entries.withColumn("number", F.when(F.col("at") == 0, numeric_id(F.col("id"))))
    entries = number_in_order(entries, ["group", "at", "number"], "place").withColumn("accepted", F.lit(True))
    cleared = F.lit(NEVER)
    if clearings is not None:
        entries, cleared = _next_place(entries, clearings, ["group"], "cleared"), F.col("cleared")
    entries = written_once(entries, "log-entries")
    before = Window.partitionBy("group", "name").orderBy("at", "place").rowsBetween(Window.unboundedPreceding, -1)
    while True:
        ended = _next_place(entries, deletions, ["group", "id"], "deleted").withColumn("ended", F.least("deleted", cleared))
        lived = ended.withColumn("died", F.when(F.col("accepted"), F.col("ended")).otherwise(F.col("at")))
        free = F.coalesce(F.max("died").over(before), F.lit(0)) <= F.col("at")
        judged = lived.withColumn("free", (F.col("at") == 0) | free)
        judged = written_once(judged.withColumn("died", F.when(F.col("free"), F.col("ended")).otherwise(F.col("at"))), "judged-entries")
        numbered = _new_ids(judged).withColumn("new_id", F.when(F.col("at") == 0, F.col("id")).when(F.col("free"), F.col("new_id")))
        numbered = written_once(numbered, "numbered-entries")
        settled = numbered.where("free <> accepted or not new_id <=> id").isEmpty()
        if settled:
            return numbered.select("group", "id", "name", "item", "at", "accepted", "died")
        entries = written_once(numbered.select(*[c for c in entries.columns if c not in ("id", "accepted")],
                                               F.col("new_id").alias("id"), F.col("free").alias("accepted")), "log-entries")


def _filled(c: str) -> Column:
    return F.col(c).isNotNull() & ~F.col(c).rlike(BLANK_TEXT)


def _settled_registry(requests: DataFrame, rooms: DataFrame, devices: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The numbered log, and the accepted rooms and plugs with their places of birth and death in it."""
    log = written_once(number_in_order(requests, ["requested_at", *[c for c in requests.columns if c != "requested_at"]], "at"), "request-log")
    everywhere = F.lit(ALL_ROOMS).alias("group")
    room_deletes = log.where("action = 'delete_zone' and zone_id is not null")
    room = F.struct("zone_name").alias("item")
    settled_rooms = written_once(settle(
        rooms.select(everywhere, F.col("zone_id").alias("id"), F.lower("zone_name").alias("name"), room),
        log.where((F.col("action") == "add_zone") & _filled("zone_name")).select(everywhere, F.lower("zone_name").alias("name"), room, "at"),
        room_deletes.select(everywhere, F.col("zone_id").alias("id"), "at")).where("accepted"), "settled-rooms")

    # A plug can be added while the last room with that id lives.
    wanted = log.where((F.col("action") == "add_device") & _filled("appliance") & _filled("device_ip")
                       & F.col("role").isin(*ROLES) & F.col("connection").isin(*CONNECTIONS))
    births = settled_rooms.select(F.col("id").alias("zone_id"), "at", "died")
    earlier = Window.partitionBy("zone_id").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    housed = wanted.unionByName(births, allowMissingColumns=True).withColumn("room_until", F.max("died").over(earlier))
    housed = housed.where("action is not null and room_until > at")

    plug = F.struct(*[c for c in DEVICE_FIELDS if c not in ("zone_id", "device_id")]).alias("item")
    zone, name = F.col("zone_id").alias("group"), F.lower("appliance").alias("name")
    settled_plugs = settle(
        devices.select(zone, F.col("device_id").alias("id"), name, plug), housed.select(zone, name, plug, "at"),
        log.where("action = 'delete_device' and zone_id is not null and device_id is not null").select(
            zone, F.col("device_id").alias("id"), "at"),
        room_deletes.select(zone, "at")).where("accepted")
    return log, settled_rooms, settled_plugs


def apply_requests(requests: DataFrame, rooms: DataFrame, devices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rooms and plugs after all requests, each applied to what the earlier ones left.

    Requests at the same time are ordered by their content.  Refused are new
    rooms without a name or with that of a living room, and new plugs that
    fail the form's checks, whose room does not exist at that time or has a
    plug of that name (ignoring case).  Deleting a room deletes its plugs.
    Rows without a ``zone_id`` stay as they are.
    """
    _, settled_rooms, settled_plugs = _settled_registry(requests, rooms, devices)
    left_rooms = settled_rooms.where(F.col("died") == NEVER).select(F.col("id").alias("zone_id"), "item.zone_name")
    left_plugs = settled_plugs.where(F.col("died") == NEVER).select(
        F.col("group").alias("zone_id"), F.col("id").alias("device_id"), "item.*").select(*DEVICE_FIELDS)
    return left_rooms, left_plugs


def _sole_spans(entries: DataFrame, log: DataFrame, key: list[str], name: str) -> DataFrame:
    """``key``, ``name``, ``since`` and ``until`` of the spans in which one entry alone had that key.

    Entries of a key are numbered, so that where a single one lives, the sum
    of the living ones' numbers tells which it is.
    """
    times = log.select("at", F.unix_micros("requested_at").alias("time"))
    born, died = times.toDF("at", "since"), times.toDF("died", "until")
    lives = (entries.select(*key, name, "at", "died").dropna(subset=key).join(born, "at", "left").join(died, "died", "left")
             .withColumn("since", F.coalesce("since", F.lit(-NEVER))).withColumn("until", F.coalesce("until", F.lit(NEVER)))
             .withColumn("number", F.row_number().over(Window.partitionBy(*key).orderBy("at", name)).cast("long")))
    lives = written_once(lives, "registry-lives")
    change = F.explode(F.array(F.struct(F.col("since").alias("moment"), F.lit(1).alias("n"), "number"),
                               F.struct(F.col("until").alias("moment"), F.lit(-1).alias("n"), (-F.col("number")).alias("number"))))
    changes = lives.select(*key, change.alias("change")).groupBy(*key, F.col("change.moment").alias("since")).agg(
        F.sum("change.n").alias("n"), F.sum("change.number").alias("number"))
    order = Window.partitionBy(*key).orderBy("since")
    alone = changes.select(*key, "since", F.lead("since").over(order).alias("until"),
                           F.sum("n").over(order).alias("n"), F.sum("number").over(order).alias("number")).where("n = 1")
    return alone.join(lives.select(*key, "number", name), [*key, "number"]).select(*key, name, "since", "until")


def registry_spans(requests: DataFrame, rooms: DataFrame, devices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Which name each room id and plug id stood for, and when.

    ``since`` (included) and ``until`` (excluded) are microseconds since the
    epoch.  An id that several entries share at a time has no name then.
    """
    log, settled_rooms, settled_plugs = _settled_registry(requests, rooms, devices)
    return (_sole_spans(settled_rooms.select(F.col("id").alias("zone_id"), "item.zone_name", "at", "died"), log, ["zone_id"], "zone_name"),
            _sole_spans(settled_plugs.select(F.col("group").alias("zone_id"), F.col("id").alias("device_id"), "item.appliance", "at", "died"),
                        log, ["zone_id", "device_id"], "appliance"))


def _named_at(rows: DataFrame, spans: DataFrame, key: list[str], name: str, time: Column) -> DataFrame:
    spans = spans.select(*[F.col(c).alias(f"_{c}") for c in key], F.col(name).alias(f"{name}_then"), "since", "until")
    same = [F.col(c) == F.col(f"_{c}") for c in key]
    return rows.join(spans, [*same, time >= F.col("since"), time < F.col("until")], "left") \
        .drop("since", "until", *[f"_{c}" for c in key])


def credit_by_history(minutes: DataFrame, room_spans: DataFrame, plug_spans: DataFrame) -> DataFrame:
    """Minute energy under the room name and appliance registered when each minute began.

    Ids of deleted plugs are given out again, so today's registry may name
    another plug; ``relabelled`` marks the minutes where it does.
    """
    began = F.unix_micros("window_start")
    named = _named_at(_named_at(minutes, plug_spans, ["zone_id", "device_id"], "appliance", began),
                      room_spans, ["zone_id"], "zone_name", began)
    kept = F.col("zone_name").eqNullSafe(F.col("zone_name_then")) & F.col("appliance").eqNullSafe(F.col("appliance_then"))
    return named.select("zone_id", "device_id", "window_start", F.col("zone_name_then").alias("zone_name"),
                        F.col("appliance_then").alias("appliance"), "energy_wh", (~kept).alias("relabelled"))
