"""Reading landed files from storage numbers their lines exactly as a sequential reader would."""

from __future__ import annotations

import os
import random
import tempfile


def test_job_reading_the_store_equals_job_reading_the_table(spark, sf0001):
    """Write the sf0.001 objects as real files, point notices at them, and run the job both ways."""
    from pyspark.sql import functions as F

    from alertflow.config import JobConfig
    from alertflow.plans.jobs import run_folder
    from alertflow.sources.tables import load_feed_tables
    from alertflow.streaming.pipeline import AlertJob, JobOutputs

    t = load_feed_tables(spark, sf0001)
    store = tempfile.mkdtemp(prefix="alertflow-store-")
    objects = t.objects.where(F.col("name").contains("CM_UPDATES_EVENTS")).collect()
    lines = {}
    for r in t.lines.collect():
        lines.setdefault(r.object_uri, []).append((r.line_no, r.line))
    listing = []
    for o in objects:
        local = os.path.join(store, o.name)
        os.makedirs(os.path.dirname(local), exist_ok=True)
        with open(local, "w", encoding="utf-8", newline="") as fh:
            for _, text in sorted(lines.get(o.object_uri, [])):
                fh.write(text + "\n")
        listing.append((o.object_uri, "file:" + local))
    rename = spark.createDataFrame(listing, "object_uri string, local string")
    objects_df = t.objects.join(rename, "object_uri").withColumn("object_uri", F.col("local")).drop("local")
    lines_df = t.lines.join(rename, "object_uri").withColumn("object_uri", F.col("local")).drop("local")
    # Notices naming the store folder as the bucket, so paths resolve to the local files.
    notices = t.notices.withColumn(
        "data",
        F.when(
            F.get_json_object("data", "$.name").isNotNull(),
            F.to_json(F.struct(F.lit(store).alias("bucket"), F.get_json_object("data", "$.name").alias("name"))),
        ).otherwise(F.col("data")),
    )
    cfg = JobConfig(uri_scheme="file:")
    states = []
    for read_store in (False, True):
        root = run_folder(spark, "store-check")
        outs = JobOutputs(f"{root}/state", f"{root}/messages", errors_root=f"{root}/errors")
        job = AlertJob(spark, objects_df, lines_df, t.state, outs, cfg, read_store=read_store)
        job.run_bounded(notices, 0)
        states.append(sorted(tuple(r) for r in job.state.current().drop("updatedtimestamp").collect()))
    assert states[0] == states[1]
    assert len(states[0]) > 0
