"""Data Vault loads: hubs, links and the membership-history satellite.

* A *hub* maps each business id to its hash key.
* The *link* ``l_user_group_activity`` holds one row per known (user, group) pair with
  any staged event; its key is ``hash_key(hk_user_id, hk_group_id)``.
* The *satellite* ``s_auth_history`` holds one row per staged event of a known user in a
  known group, repeats kept.
* The *link* ``l_user_message`` ties each message to its known author.

Every row of one load carries the same ``load_dt`` (the run's parameter) and ``load_src``.
Events whose user or group is unknown are dropped by semi joins against the hubs; the
audits in :mod:`vaultflow.operators.quality` report them.  Joins carry no broadcast hints:
adaptive execution broadcasts a hub only when its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultflow.functions.keys import hash_key
from vaultflow.session import WorkTables, spread_by

LOAD_SRC = "s3"

H_USERS_COLUMNS = ("hk_user_id", "user_id", "load_dt", "load_src")
H_GROUPS_COLUMNS = ("hk_group_id", "group_id", "registration_dt", "load_dt", "load_src")
LINK_COLUMNS = ("hk_l_user_group_activity", "hk_user_id", "hk_group_id", "load_dt", "load_src")
SATELLITE_COLUMNS = ("hk_l_user_group_activity", "user_id_from", "event", "event_dt",
                     "load_dt", "load_src")
USER_MESSAGE_COLUMNS = ("hk_l_user_message", "hk_user_id", "hk_message_id", "load_dt",
                        "load_src")


def load_dt_column(load_dt: dt.datetime | str | Column | None) -> Column:
    """The run's load timestamp as a zone-free literal; ``None`` means the query start."""
    if load_dt is None:
        return F.localtimestamp()
    if isinstance(load_dt, Column):
        return load_dt.cast("timestamp_ntz")
    if isinstance(load_dt, dt.datetime):
        return F.lit(load_dt.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")
    return F.lit(str(load_dt)).cast("timestamp_ntz")


def stamp_load(df: DataFrame, load_dt=None, load_src: str = LOAD_SRC) -> DataFrame:
    """Add ``load_dt`` and ``load_src``, the same values on every row."""
    return df.withColumns({"load_dt": load_dt_column(load_dt), "load_src": F.lit(load_src)})


def project_payload(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Select and rename columns: ``{"datetime": "event_dt", ...}`` (source -> target)."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def filter_event(df: DataFrame, event: str, column: str = "event") -> DataFrame:
    """Rows whose event text equals ``event`` exactly (case and spaces matter)."""
    return df.filter(F.col(column) == F.lit(event))


# ---------------------------------------------------------------- hubs

def load_hub(df: DataFrame, business_key: str, hub_key: str, attrs: dict | None = None,
             load_dt=None, source_key: str = "id") -> DataFrame:
    """A hub: one hash-keyed row per distinct non-NULL business id.

    ``attrs`` maps output column -> aggregate Column for descriptive attributes kept per
    id (for example the earliest registration time).
    """
    keyed = df.filter(F.col(source_key).isNotNull()).withColumnRenamed(source_key, business_key)
    if attrs:
        per_id = keyed.groupBy(business_key).agg(*[agg.alias(name) for name, agg in attrs.items()])
    else:
        per_id = keyed.select(business_key).distinct()
    return stamp_load(per_id.withColumn(hub_key, hash_key(business_key)), load_dt)


def load_hub_users(users: DataFrame, load_dt=None) -> DataFrame:
    """User hub: one hash-keyed row per distinct non-NULL ``id``."""
    return load_hub(users, "user_id", "hk_user_id", load_dt=load_dt).select(*H_USERS_COLUMNS)


def load_hub_groups(groups: DataFrame, load_dt=None) -> DataFrame:
    """Group hub: one hash-keyed row per distinct non-NULL ``id`` with its registration time."""
    return load_hub(groups, "group_id", "hk_group_id", {"registration_dt": F.min("registration_dt")},
                    load_dt).select(*H_GROUPS_COLUMNS)


def new_keys_only(df: DataFrame, target: DataFrame, key: str | list[str]) -> DataFrame:
    """Rows of ``df`` whose key is not yet in ``target`` (an anti join, NULL-safe for keys)."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.join(target.select(*keys), on=keys, how="left_anti")


def load_hub_users_incremental(users: DataFrame, existing_hub: DataFrame, load_dt=None) -> DataFrame:
    """Rows to append to an existing user hub: users whose id it does not hold yet."""
    return new_keys_only(load_hub_users(users, load_dt), existing_hub, "user_id") \
        .select(*H_USERS_COLUMNS)


# ---------------------------------------------------------------- resolution

def resolve_known(events: DataFrame, h_users: DataFrame, h_groups: DataFrame,
                  user_col: str = "user_id", group_col: str = "group_id") -> DataFrame:
    """Events whose user and group are both in the hubs; other rows are dropped."""
    known_users = h_users.select(F.col("user_id").alias(user_col))
    known_groups = h_groups.select(F.col("group_id").alias(group_col))
    return (events.join(known_users, on=user_col, how="left_semi")
            .join(known_groups, on=group_col, how="left_semi"))


def split_events(events: DataFrame, h_users: DataFrame, h_groups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The events that :func:`resolve_known` keeps, and those that :func:`unresolved_events` gives.

    Each id of the log is looked up once, and those that the hubs lack are stored.  They are
    mostly few, so the events are marked with them without being shuffled.
    """
    work = WorkTables(events.sparkSession, "unknown-ids")
    marked, known = events, F.lit(True)
    for key, hub in (("user_id", h_users), ("group_id", h_groups)):
        unknown = work.save(new_keys_only(events.select(key).filter(F.col(key).isNotNull()).distinct(), hub, key))
        marked = marked.join(unknown.withColumn(f"_no_{key}", F.lit(True)), key, "left")
        known = known & F.col(key).isNotNull() & F.col(f"_no_{key}").isNull()
    return marked.filter(known).select(events.columns), marked.filter(~known).select(events.columns)


def unresolved_events(events: DataFrame, h_users: DataFrame, h_groups: DataFrame) -> DataFrame:
    """Events that :func:`resolve_known` drops, as their user or group is not in the hubs."""
    by_user = h_users.select("user_id")
    return (events.join(by_user, "user_id", "left_anti").unionByName(
        events.join(by_user, "user_id", "left_semi").join(h_groups.select("group_id"), "group_id", "left_anti"))
        .select(events.columns))


def resolve_hub_keys(events: DataFrame, h_users: DataFrame, h_groups: DataFrame) -> DataFrame:
    """Adds ``hk_user_id`` and ``hk_group_id`` by business id; unknown ids are dropped.

    The keys are recomputed from the business ids rather than fetched from the hubs, which
    is the same value by construction and saves a wide join per hub.
    """
    return resolve_known(events, h_users, h_groups).withColumns({
        "hk_user_id": hash_key("user_id"), "hk_group_id": hash_key("group_id")})


def link_key(hk_user: Column | str = "hk_user_id", hk_group: Column | str = "hk_group_id") -> Column:
    return hash_key(hk_user, hk_group)


def distinct_pairs(df: DataFrame, keys: tuple[str, ...] = ("user_id", "group_id")) -> DataFrame:
    """Unique key combinations, found in tasks of bounded size."""
    return spread_by(df.select(*keys), df.count(), *keys).distinct()


# ---------------------------------------------------------------- link and satellite

def load_link_user_group_activity(group_log: DataFrame, h_users: DataFrame, h_groups: DataFrame,
                                  load_dt=None, existing: DataFrame | None = None) -> DataFrame:
    """User-group link rows: one per known (user, group) pair with any event.

    With ``existing`` the result holds only the pairs that table does not contain yet
    (the incremental load); without it the result is the whole table (a full refresh).
    """
    link = link_rows(resolve_known(distinct_pairs(group_log), h_users, h_groups), load_dt)
    return link if existing is None else new_keys_only(link, existing, "hk_l_user_group_activity").select(*LINK_COLUMNS)


def link_rows(pairs: DataFrame, load_dt=None) -> DataFrame:
    """User-group link rows of distinct pairs whose user and group are known."""
    keyed = pairs.withColumns({"hk_user_id": hash_key("user_id"), "hk_group_id": hash_key("group_id")})
    return stamp_load(keyed.withColumn("hk_l_user_group_activity", link_key()), load_dt).select(*LINK_COLUMNS)


def load_satellite_auth_history(group_log: DataFrame, h_users: DataFrame, h_groups: DataFrame,
                                load_dt=None) -> DataFrame:
    """Membership-history satellite: one row per resolved event, exact repeats kept."""
    return satellite_rows(resolve_known(group_log, h_users, h_groups), load_dt)


def satellite_rows(events: DataFrame, load_dt=None) -> DataFrame:
    """Satellite rows of events whose user and group are known."""
    keyed = events.withColumn(
        "hk_l_user_group_activity", link_key(hash_key("user_id"), hash_key("group_id")))
    payload = project_payload(keyed, {
        "hk_l_user_group_activity": "hk_l_user_group_activity",
        "user_id_from": "user_id_from",
        "event": "event",
        "datetime": "event_dt",
    })
    return stamp_load(payload, load_dt).select(*SATELLITE_COLUMNS)


def link_history(satellite: DataFrame, link: DataFrame) -> DataFrame:
    """Satellite rows with the user and group keys of their link."""
    return satellite.join(link.select("hk_l_user_group_activity", "hk_user_id", "hk_group_id"),
                          on="hk_l_user_group_activity", how="inner")


def load_link_user_message(dialog_rows: DataFrame, h_users: DataFrame, load_dt=None,
                           existing: DataFrame | None = None) -> DataFrame:
    """User-message link: one row per message (redeliveries once) whose author is known."""
    messages = dialog_rows.select("message_id", "message_from").distinct()
    known = messages.join(h_users.select(F.col("user_id").alias("message_from")),
                          on="message_from", how="left_semi")
    keyed = known.withColumns({"hk_user_id": hash_key("message_from"),
                               "hk_message_id": hash_key("message_id")})
    keyed = keyed.withColumn("hk_l_user_message", hash_key("hk_user_id", "hk_message_id"))
    if existing is not None:
        keyed = new_keys_only(keyed, existing, "hk_l_user_message")
    return stamp_load(keyed, load_dt).select(*USER_MESSAGE_COLUMNS)
