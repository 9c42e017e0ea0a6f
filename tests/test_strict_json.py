"""Strict JSON decoding against an independent Python decoder."""

import json

import pytest
from pyspark.sql import functions as F

from reelpulse.functions.strict_json import with_decoded_object
from reelpulse.schemas import CATALOG_FIELDS, LIKE_FIELDS, VIEW_FIELDS


def _reject_constant(token):
    raise ValueError(f"non-standard constant {token}")


def python_reason(text, fields):
    """Brute-force decoder: Python's json module in strict mode."""
    if text is None:
        return None
    try:
        value = json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return "malformed"
    if not isinstance(value, dict):
        return "not_object"
    if any(value.get(name) is None for name in fields):
        return "missing"
    for name, kind in fields.items():
        v = value[name]
        if kind == "integer" and not (type(v) is int and -2**63 <= v < 2**63):
            return "type"
        if kind == "string" and not isinstance(v, str):
            return "type"
        if kind == "boolean" and not isinstance(v, bool):
            return "type"
        if kind == "number" and not (type(v) in (int, float)):
            return "type"
    return None


# Payloads made up for the test, covering every rejection rule.
VIEW_PAYLOADS = [
    '{"_id":1,"title":"A","adult":false,"view_category":"half"}',
    '{"_id":1,"title":"A"}',
    '{"_id":"1","title":"A","view_category":"half"}',
    '{"_id":1,"title":7,"view_category":"half"}',
    "{'_id':1,'title':'A','view_category':'half'}",
    '{"_id":1,',
    '{}',
    '[1, 2]',
    'null',
    '"text"',
    '',
    '{"_id":null,"title":"A","view_category":"half"}',
    '{"_id":9223372036854775807,"title":"A","view_category":"full"}',
    '{"_id":9223372036854775808,"title":"A","view_category":"full"}',
    '{"_id":-9223372036854775808,"title":"A","view_category":"full"}',
    '{"_id":1.5,"title":"A","view_category":"full"}',
    '{"_id":1e3,"title":"A","view_category":"full"}',
    '{"_id":2,"title":"\\u00c9t\\u00e9 \\u200b","view_category":" full"}',
    '{"_id":3,"title":"B","view_category":5}',
    '{"_id":4,"title":"B","view_category":"half"} trailing',
    '{"_id":4,"title":"B","view_category":"half"}{"x":1}',
    '  {"_id":5, "title": "C", "view_category": "start_only", "extra": {"a": [1, 2]}}  ',
    '{"_id":6,"title":"D","view_category":"half","n":NaN}',
    '{"_id":1,"title":"A","view_category":"half"},0]',
    '{"_id":1,"title":"A","view_category":"half"},0] and more',
    '{"_id":1,"title":"A","view_category":"half","x":1,"x":2}',
]

LIKE_PAYLOADS = [
    '{"_id":1,"score":4.31}', '{"_id":1,"score":"4"}', '{"_id":1,"score":null}', '{"_id":1}',
    '{"_id":1,"score":NaN}', '{"_id":1,"score":1e0}', '{"_id":1,"score":-0.0}',
    '{"_id":1,"score":10}', '{"_id":1,"score":3.14159265}', '{"_id":"x","score":1}',
    '{"score":2.50,"_id":7}', "{'_id':1,'score':2}", '{"_id":1,"score":true}',
]


@pytest.mark.parametrize("payloads,fields", [(VIEW_PAYLOADS, VIEW_FIELDS),
                                             (LIKE_PAYLOADS, LIKE_FIELDS)])
def test_reasons_match_python_decoder(spark, payloads, fields):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "i int, v string")
    decoded = with_decoded_object(df, "v", fields).orderBy("i")
    got = [r["reason"] for r in decoded.collect()]
    want = [python_reason(p, fields) for p in payloads]
    assert got == want


def test_decoded_values_keep_text_exactly(spark):
    df = spark.createDataFrame([(VIEW_PAYLOADS[17],)], "v string")
    row = with_decoded_object(df, "v", VIEW_FIELDS).first()
    assert row["_id"] == 2 and row["title"] == "Été \u200b" and row["view_category"] == " full"
    df = spark.createDataFrame([(LIKE_PAYLOADS[8],)], "v string")
    assert with_decoded_object(df, "v", LIKE_FIELDS).first()["score"] == 3.14159265


def test_doubtful_payloads_are_judged_strictly(spark):
    # made up for the test: payloads that a lenient reader takes for good ones, or the other way round
    half = '"view_category":"half"'
    views = ['{"_id":1,"_id":"2","title":"A",%s}', '{"_id":"2","_id":1,"title":"A",%s}', '{"_id":1,"_id":null,"title":"A",%s}',
             '{"_id":1,"title":true,%s}', '{"_id":1,"title":"true",%s}', '{"_id":1,"title":"1917",%s}', '{"_id":1,"title":-7,%s}',
             '{"_id":1,"title":{"a":1},%s}', '{"_id":1,"title":["a"],%s}', '{"_id":1,"title":"[A]",%s}', '{"_id":1,"title":"{A}",%s}',
             '{"_id":1,"title":"A",%s}}', '{"_id":1,"title":"A",%s},{"x":1}', '{"_id":1,"title":"A",%s},',
             '{"_id":1,"title":"A",%s}],"payloads":[{"_id":2,"title":"B","view_category":"full"}', '{"_id":1,"title":"A",%s,"x":01}']
    views = [text % half for text in views]
    likes = ['{"_id":1,"score":"NaN"}', '{"_id":1,"score":"Infinity"}', '{"_id":1,"score":0}', '{"_id":1,"score":0.1}']
    for payloads, fields in ((views, VIEW_FIELDS), (likes, LIKE_FIELDS)):
        df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "i int, v string")
        for row in with_decoded_object(df, "v", fields).collect():
            assert row["reason"] == python_reason(row["v"], fields), row["v"]
            if row["reason"] is None:
                assert {name: row[name] for name in fields} == {name: json.loads(row["v"])[name] for name in fields}


def test_good_payloads_need_no_variant(spark):
    df = spark.createDataFrame([(VIEW_PAYLOADS[0],), (VIEW_PAYLOADS[4],)], "v string")
    decoded = with_decoded_object(df, "v", VIEW_FIELDS)
    plan = decoded._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1 and plan.count("parseJson") == 1
    assert [(r["_id"], r["reason"]) for r in decoded.collect()] == [(1, None), (None, "malformed")]


def test_catalog_rules(spark):
    lines = ['{"id":1,"original_title":"  Spaced  ","adult":false,"video":false}',
             '{"id":"2","original_title":"X","adult":false}', '{"id":3,"adult":null,"original_title":"Y"}',
             '', '{"id":4,"original_title":"Z","adult":true']
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, v string")
    decoded = with_decoded_object(df, "v", CATALOG_FIELDS).orderBy("i").collect()
    assert [r["reason"] for r in decoded] == [python_reason(s, CATALOG_FIELDS) for s in lines]
    assert decoded[0]["original_title"] == "  Spaced  "


def test_real_payloads_match_python_decoder(spark, data_root):
    """Every distinct payload of the odd tables decodes as Python decides."""
    for table, fields in (("view_records", VIEW_FIELDS), ("like_records", LIKE_FIELDS)):
        df = spark.read.parquet(f"{data_root}/odd/{table}.parquet").select("value") \
            .where(F.col("value").isNotNull()).distinct()
        rows = with_decoded_object(df, "value", fields).select("value", "reason").collect()
        mismatches = [(r["value"], r["reason"]) for r in rows
                      if r["reason"] != python_reason(r["value"], fields)]
        assert not mismatches[:5]
