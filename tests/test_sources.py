"""File sources, message decoding and small relational helpers."""

import json
import os
import tempfile

import pytest

from wayfarer.functions.columns import clean_text, split_to_columns


# Made-up files: how each text is cut, as (piece, whether it is an element).
CUT = [('[{"a": "}{,]"}, {"b": {"c": [1]}}]', [('{"a": "}{,]"}', True), ('{"b": {"c": [1]}}', True)]),
       ('[{"a": 1},\n {"b": {"c": "x', [('{"a": 1}', True), ('{"b": {"c": "x', False)]), ('[{"a": 1}', [('{"a": 1}', True)]),
       ("[", []), ("[]", []), (" \n", []), ("", []), ("no [", [("no [", False)]), ('\ufeff[1, "é"] x', [("1", True), ('"é"', True), ("x", False)]),
       ('[{"a": 1} {"b": 2}]', [('{"a": 1}', True), ('{"b": 2}]', False)]), ("[1,]", [("1", True)]), ("[" * 100_000, None)]


def test_text_helpers(spark):
    df = spark.createDataFrame([("Adams County ",), ("[a'b] ",)], "t STRING")
    out = df.select(clean_text("t", drop_last=True).alias("x"),
                    clean_text("t", remove="'[]", strip="").alias("y")).collect()
    assert out[0].x == "Adams County" and out[1].y == "ab"
    parts = spark.createDataFrame([("1,2",)], "t STRING").select(*split_to_columns("t", ",", ["a", "b", "c"]))
    assert tuple(parts.collect()[0]) == ("1", "2", None)
    rest = spark.createDataFrame([("1,2,3",)], "t STRING").select(*split_to_columns("t", ",", ["a", "b"]))
    assert tuple(rest.collect()[0]) == ("1", "2,3")
