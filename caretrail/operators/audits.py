"""Audits across feeds: HL7 feed profile, feed freshness, masking leaks, identity linkage."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretrail.functions.dates import utc_date, utc_timestamp
from caretrail.operators.graph import connected_components
from caretrail.operators.masking import MaskRule
from caretrail.sources.feed import landing_hospital
from caretrail.sources.hl7 import field, has_segment, segment


def hl7_profile(messages: DataFrame) -> DataFrame:
    """Per sender and UTC receive date: messages by type, re-sends, messages lacking PV1 or DG1.

    A re-send is any copy that is not the earliest received row of its control
    id. Instead of ranking copies in a window (which would put every copy of an
    id in one task), the earliest copy of each id is found by aggregation and
    counted against the day it fell on; re-sends are the remaining rows.
    """
    message = F.col("message")
    typed = messages.select(
        "control_id",
        "received_at",
        "sending_facility",
        utc_date("received_at").alias("received_date"),
        field(segment(message, "MSH"), 9, header=True).alias("_type"),
        has_segment(message, "PV1").alias("_pv1"),
        has_segment(message, "DG1").alias("_dg1"),
    )
    per_day = typed.groupBy("sending_facility", "received_date").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("_type") == "ADT^A01").alias("a01"),
        F.count_if(F.col("_type") == "ADT^A03").alias("a03"),
        F.count_if(F.col("_type") == "ADT^A08").alias("a08"),
        F.count_if(~F.col("_pv1")).alias("no_pv1"),
        F.count_if(~F.col("_dg1")).alias("no_dg1"),
    )
    firsts = (
        typed.groupBy("control_id")
        .agg(F.min(F.struct("received_at", "sending_facility")).alias("_first"))
        .select(
            F.col("_first.sending_facility").alias("sending_facility"),
            utc_date("_first.received_at").alias("received_date"),
        )
        .groupBy("sending_facility", "received_date")
        .agg(F.count(F.lit(1)).alias("_firsts"))
    )
    return per_day.join(firsts, ["sending_facility", "received_date"], "left").select(
        "sending_facility",
        "received_date",
        "messages",
        "a01",
        "a03",
        "a08",
        (F.col("messages") - F.coalesce("_firsts", F.lit(0))).alias("duplicates"),
        "no_pv1",
        "no_dg1",
    )


def feed_freshness(feed: DataFrame, messages: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per hospital and channel: last arrival up to ``as_of``, arrivals, whole days silent."""
    cutoff = utc_timestamp(as_of)
    csv = (
        feed.where(F.col("landed_at") <= cutoff)
        .select(
            landing_hospital().alias("hospital"),
            F.col("landed_at").alias("arrived"),
            "source_file",
        )
        .groupBy("hospital")
        .agg(F.max("arrived").alias("last_arrival"), F.count_distinct("source_file").alias("arrivals"))
        .withColumn("channel", F.lit("CSV"))
    )
    hl7 = (
        messages.where(F.col("received_at") <= cutoff)
        .groupBy(F.col("sending_facility").alias("hospital"))
        .agg(F.max("received_at").alias("last_arrival"), F.count(F.lit(1)).alias("arrivals"))
        .withColumn("channel", F.lit("HL7"))
    )
    silent = F.floor((F.unix_micros(cutoff) - F.unix_micros(F.col("last_arrival"))) / F.lit(86_400_000_000)).cast("int")
    return csv.unionByName(hl7).select("hospital", "channel", "last_arrival", "arrivals", silent.alias("silent_days"))


def masking_leaks(stays: DataFrame, feed: DataFrame, rules: Sequence[MaskRule]) -> DataFrame:
    """Per masked column: silver rows checked and rows whose value still equals or reveals raw data.

    Silver values are first counted per distinct value, so the join with the raw
    values moves one row per distinct value; a constant mask (one value on every
    row) cannot skew it.
    """
    cols = [r.column for r in rules]
    as_text = {c: F.col(c).cast("string") for c in cols}
    silver_values = (
        stays.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), as_text[c].alias("value")) for c in cols])).alias("v"))
        .select("v.column_name", "v.value")
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    raw_values = (
        feed.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])).alias("v"))
        .select("v.column_name", "v.value")
        .where(F.col("value").isNotNull())
        .distinct()
        .withColumn("_raw", F.lit(True))
    )
    joined = silver_values.join(raw_values, ["column_name", "value"], "left")
    reveals = (
        F.coalesce(F.col("_raw"), F.lit(False))
        | ((F.col("column_name") == "contact_number") & F.coalesce(F.col("value").rlike("[0-9]"), F.lit(False)))
        | ((F.col("column_name") == "date_of_birth") & F.col("value").isNotNull())
    )
    leaks = joined.groupBy("column_name").agg(
        F.sum(F.when(reveals, F.col("n")).otherwise(0)).cast("long").alias("leaked_rows"),
        F.sum("n").cast("long").alias("checked_rows"),
    )
    return leaks.select("column_name", "checked_rows", "leaked_rows")


def row_identity_keys() -> Column:
    """The identity keys that a landed row carries, NULL for what it lacks: name + birth date, and e-mail, normalized."""
    first = F.lower(F.trim("first_name"))
    last = F.lower(F.trim("last_name"))
    mail = F.lower(F.trim("email"))
    name_key = F.when(
        first.isNotNull() & last.isNotNull() & F.col("date_of_birth").isNotNull(),
        F.concat_ws("\u0001", F.lit("n"), first, last, F.col("date_of_birth")),
    )
    mail_key = F.when(mail.isNotNull(), F.concat_ws("\u0001", F.lit("e"), mail))
    return F.array(name_key, mail_key)


def identity_keys(feed: DataFrame) -> DataFrame:
    """(patient id, identity key) pairs; ids as landed, since they are shorter than their hashes."""
    ids = feed.where(F.col("patient_id").isNotNull())
    keys = ids.select(F.col("patient_id").alias("node"), F.explode(row_identity_keys()).alias("key"))
    return keys.where(F.col("key").isNotNull()).distinct()


def link_records(feed: DataFrame) -> DataFrame:
    """Connected components of patient ids linked by shared identity keys.

    Every id is linked to the smallest id with the same key, so a key shared by many
    ids costs one link per id, never one per pair. Ids are hashed once they are grouped.
    """
    membership = identity_keys(feed)
    hubs = membership.groupBy("key").agg(F.min("node").alias("hub"))
    groups = connected_components(membership.join(hubs, "key"), "node", "hub")
    nodes = feed.where(F.col("patient_id").isNotNull()).select(F.col("patient_id").alias("node")).distinct()
    labels = nodes.join(groups, "node", "left").select("node", F.coalesce("component", "node").alias("label")).checkpoint()
    hashed = F.sha2("node", 256)
    clusters = labels.groupBy("label").agg(F.min(hashed).alias("cluster_id"), F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(clusters, "label").select(hashed.alias("patient_id"), "cluster_id", "cluster_size")
