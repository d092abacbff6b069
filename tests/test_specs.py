"""Goal catalogs and field specs read from XML files."""

from __future__ import annotations

import tempfile

from clickrelay.sources.field_spec import FieldSpec, apply_field_spec, read_field_spec_xml
from clickrelay.sources.goals import goal_catalog, read_goal_xml

# Made-up goal file: a repeated id (the later one wins), a spaced step, an empty goal.
GOALS_XML = """<goals>
  <goal id="buy">/product,/cart</goal>
  <goal id="spaced">/home, /product</goal>
  <goal id="buy">/cart,/checkout</goal>
  <goal id="empty"></goal>
</goals>
"""

SPEC_XML = """<fieldspec>
  <field name="sessionid" type="String">sessionid</field>
  <field name="timestamp" type="Long">ts</field>
</fieldspec>
"""


def _write(text: str) -> str:
    path = tempfile.mkdtemp(prefix="spec-") + "/spec.xml"
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_goal_xml(spark):
    catalog = {r["goal_id"]: r["flow"]
               for r in goal_catalog(read_goal_xml(spark, _write(GOALS_XML))).collect()}
    assert catalog == {"buy": ["/cart", "/checkout"], "spaced": ["/home", " /product"],
                       "empty": []}


def test_field_spec_xml(spark):
    spec = read_field_spec_xml(spark, _write(SPEC_XML))
    assert spec == [FieldSpec("sessionid", "sessionid", "String"),
                    FieldSpec("timestamp", "ts", "Long")]
    df = spark.createDataFrame([("s", "12"), ("t", "n/a"), ("u", "-3")],
                               "sessionid string, ts string")
    assert [tuple(r) for r in apply_field_spec(df, spec).collect()] == [
        ("s", 12), ("t", None), ("u", -3)]
