"""What the latest values of devices do not tell: how their state changed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrelay.operators.history import state_periods
from clickrelay.sources.envelopes import read_table

DEVICE_TOPICS = ("devices", "devices_v2")
TRACKED_FIELDS = ("owner_uid", "os_type", "active", "firmware")
ARRIVAL = ("timestamp", "topic", "partition", "offset")


def device_state_history(spark: SparkSession, tables_dir: str, fields: Sequence[str] = TRACKED_FIELDS) -> DataFrame:
    """Every period in which the tracked fields of a device stayed the same."""
    records = (read_table(spark, tables_dir, "device_records").where(F.col("topic").isin(*DEVICE_TOPICS) & F.col("value.device_id").isNotNull())
               .select("value.device_id", *ARRIVAL, *[f"value.{f}" for f in fields]).distinct())
    return state_periods(records, "device_id", ARRIVAL, fields)


DEVICE_STATE_HISTORY_SQL = """
WITH r AS (SELECT DISTINCT "timestamp" AS t, topic, "partition" AS p, "offset" AS o, value.device_id AS device_id, value.owner_uid AS owner_uid,
                  value.os_type AS os_type, value.active AS active, value.firmware AS firmware
           FROM device_records WHERE topic IN ('devices', 'devices_v2') AND value.device_id IS NOT NULL),
s AS (SELECT device_id, t, topic, p, o, last_value(owner_uid IGNORE NULLS) OVER w AS owner_uid, last_value(os_type IGNORE NULLS) OVER w AS os_type,
             last_value(active IGNORE NULLS) OVER w AS active, last_value(firmware IGNORE NULLS) OVER w AS firmware
      FROM r WINDOW w AS (PARTITION BY device_id ORDER BY t, topic, p, o)),
c AS (SELECT *, row_number() OVER w = 1 OR owner_uid IS DISTINCT FROM lag(owner_uid) OVER w OR os_type IS DISTINCT FROM lag(os_type) OVER w
             OR active IS DISTINCT FROM lag(active) OVER w OR firmware IS DISTINCT FROM lag(firmware) OVER w AS begins
      FROM s WINDOW w AS (PARTITION BY device_id ORDER BY t, topic, p, o)),
n AS (SELECT *, CAST(count(*) FILTER (WHERE begins) OVER (PARTITION BY device_id ORDER BY t, topic, p, o) AS BIGINT) AS period FROM c),
g AS (SELECT device_id, period, min(t) AS valid_from, owner_uid, os_type, active, firmware, count(*) AS records
      FROM n GROUP BY device_id, period, owner_uid, os_type, active, firmware)
SELECT device_id, period, epoch_ms(valid_from) AS valid_from, epoch_ms(lead(valid_from) OVER (PARTITION BY device_id ORDER BY period)) AS valid_to,
       owner_uid, os_type, active, firmware, records FROM g
"""
