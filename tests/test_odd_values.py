"""Valid but unusual input: long chains of links, far-off clocks, other time zones and file names with special characters."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from alertflow.functions.text import ms_to_timestamp, utc_date_of_ms
from alertflow.operators.components import connected_components
from alertflow.operators.groups import with_group_value
from alertflow.plans import links, state
from alertflow.schemas import KEY


def test_long_chains_are_one_component(spark):
    order = random.Random(1).sample(range(300), 300)
    pairs = [*zip(order, order[1:]), (900, 901), (950, 950), (None, 3)]
    found = dict(connected_components(spark.createDataFrame(pairs, "a long, b long")).collect())
    assert found == dict.fromkeys(range(300), 0) | {900: 900, 901: 900, 950: 950}


def test_a_chain_of_entities_is_one_group(spark):
    chain = [(f"e{i:03}", f"line:{j}") for i in range(200) for j in (i, i + 1)]
    found = links.entity_components(spark.createDataFrame([*chain, ("line:7", "x")], f"{KEY} string, hub string")).collect()
    assert {x[KEY]: x.label for x in found} == {f"e{i:03}": "e000" for i in range(200)} | {"line:7": "line:7"}


def test_a_group_of_half_of_all_rows_is_dealt_out(spark):
    rows = spark.range(4000).select(F.when(F.col("id") < 2000, 0).otherwise(F.col("id")).alias("label"), "id")
    found = with_group_value(rows, "label", "id", "size", F.count(F.lit(1)), F.sum)
    assert {(x.label, x.size) for x in found.collect()} == {(0, 2000)} | {(i, 1) for i in range(2000, 4000)}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        by_task = with_group_value(rows, "label", "id", "size", F.count(F.lit(1)), F.sum).groupBy(F.spark_partition_id()).count()
        assert max(n for _, n in by_task.collect()) < 1000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_clocks_beyond_the_calendar_have_no_date(spark):
    nanoseconds = 1_775_000_000_000_000_000
    clocks = spark.createDataFrame([(0,), (nanoseconds,), (-nanoseconds,), (253_402_300_799_999,), (None,)], "ms long")
    found = clocks.select(utc_date_of_ms(F.col("ms")), ms_to_timestamp(F.col("ms")).isNotNull()).collect()
    assert [tuple(x) for x in found] == [(dt.date(1970, 1, 1), True), (None, False), (None, False), (dt.date(9999, 12, 31), True), (None, False)]


def test_as_of_is_utc_wherever_the_session_is(spark, sf0001):
    objects = spark.read.parquet(f"{sf0001}/landed_objects.parquet")
    moment = dt.datetime.fromisoformat(objects.select(F.expr("cast(percentile_approx(created_at, 0.5) as string)")).first()[0])
    zone = spark.conf.get("spark.sql.session.timeZone")

    def rows(as_of):
        return sorted(map(repr, state.alert_state_as_of(spark, sf0001, as_of=as_of).drop("updatedtimestamp").collect()))

    wanted = rows(moment.replace(tzinfo=dt.timezone.utc))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert rows(moment) == rows(str(moment)) == wanted
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
