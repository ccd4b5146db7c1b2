"""The topic's fields and types against Python's JSON parser."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

from tillflow.plans import jobs

TYPES = {str: "string", int: "integer", float: "decimal", bool: "boolean", type(None): "null", dict: "object", list: "array"}


def _fields(value: dict, prefix: str = ""):
    for name, inner in value.items():
        yield prefix + name, TYPES[type(inner)]
        if isinstance(inner, dict):
            yield from _fields(inner, f"{prefix}{name}.")


def _expected(rows) -> dict:
    seen = defaultdict(list)
    for r in {(r.partition, r.offset): r for r in rows}.values():
        for part in ("key", "value"):
            try:
                value = json.loads(bytes(r[part] or b"").decode())
            except ValueError:
                continue
            if isinstance(value, dict):
                for path, kind in _fields(value):
                    seen[part, path, kind].append(r.timestamp)
    return {k: (len(v), min(v), max(v)) for k, v in seen.items()}


def _got(report) -> dict:
    rows = report.collect()
    found = {tuple(r[:3]): tuple(r[3:]) for r in rows}
    assert len(found) == len(rows)
    return found


def test_report_of_the_tables(spark, data_root):
    for folder in ("sf0.01", "odd"):
        rows = spark.read.parquet(f"{data_root}/{folder}/purchase_log.parquet").collect()
        assert _got(jobs.topic_schema_report(spark, f"{data_root}/{folder}")) == _expected(rows)
