"""Extract-line typing agrees with a direct reading of the line rules."""

import os
import re

import pytest

from shoplens.sources import extract
from tests.conftest import data_dir

BEHAVIORS = {"pv", "fav", "cart", "buy"}
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def parse_by_hand(line):
    body = line[1:] if line.startswith("﻿") else line
    body = body[:-1] if body.endswith("\r") else body
    fields = body.split(",")
    if len(fields) != 5:
        return None
    vals = []
    for f in fields:
        f = f.strip(" \t")
        if len(f) >= 2 and f[0] == '"' and f[-1] == '"':
            f = f[1:-1]
        vals.append(f)
    out = []
    for i, v in enumerate(vals):
        if i == 3:
            b = v.strip(" \t\r\n").translate(LOWER)
            if b not in BEHAVIORS:
                return None
            out.append(b)
            continue
        if not re.fullmatch(r"-?[0-9]+", v) or not -(2**63) <= int(v) < 2**63:
            return None
        out.append(int(v))
    return tuple(out)


# Made-up lines for the test, covering each rule and its edges.
ODD_LINES = [
    "1,2,3,pv,1511539200",
    "﻿1,2,3,pv,1511539200",
    "1,2,3,pv,1511539200\r",
    "1,2,3,pv,1511539200\r\r",
    " 1 ,\t2\t, 3 , PV ,1511539200",
    '"1","2","3","buy","1511539200"',
    '" 1",2,3,pv,1',
    '"",2,3,pv,1',
    "1,2,3,pv",
    "1,2,3,pv,5,6",
    "1\t2\t3\tpv\t5",
    "",
    "customer_id,goods_id,category,behavior,tsp",
    "-7,2,3,cart,-1",
    "9223372036854775807,2,3,fav,1",
    "9223372036854775808,2,3,fav,1",
    "0x1F,2,3,pv,1",
    "1.2e9,2,3,pv,1",
    "12.0,2,3,pv,1",
    "+5,2,3,pv,1",
    "007,2,3,pv,1",
    "1,2,,pv,1",
    "1,2,3, buy,1",
    "1,2,3,ｐｖ,1",
    "1,2,3,pv\t,1",
    "1,2,3,pv,2017-11-30 12:00:00",
    "1,2,3,pv,1511539200.5",
    "u1,2,3,pv,1",
    "NULL,2,3,pv,1",
    "1,2,3,\"pv,buy\",1",
    "1,2,3,share,1",
    "1,2,3,pv,1\n",
]


def _check(spark, lines_df):
    parsed = extract.parse_lines(lines_df)
    got = {
        (r["source_file"], r["line_no"]): (r["customer_id"], r["goods_id"], r["category"], r["behavior"], r["tsp"])
        for r in extract.valid_rows(parsed).collect()
    }
    rejected = extract.rejected_rows(parsed).count()
    want = {}
    total = 0
    for r in lines_df.collect():
        total += 1
        p = parse_by_hand(r["line"])
        if p is not None:
            want[(r["source_file"], r["line_no"])] = p
    assert got == want
    assert len(got) + rejected == total


def test_odd_lines(spark):
    df = spark.createDataFrame([("f.csv", i + 1, line) for i, line in enumerate(ODD_LINES)], "source_file string, line_no bigint, line string")
    _check(spark, df)


@pytest.mark.parametrize("folder", [f for f in ("sf0.01", "odd") if os.path.isdir(data_dir(f))])
def test_extract_tables(spark, folder):
    _check(spark, spark.read.parquet(f"{data_dir(folder)}/behavior_lines.parquet"))


def test_audit_adds_up(spark):
    df = spark.read.parquet(f"{data_dir('sf0.01')}/behavior_lines.parquet")
    rows = extract.import_audit(df).collect()
    assert sum(r["lines"] for r in rows) == df.count()
    for r in rows:
        assert r["valid_lines"] + r["rejected_lines"] == r["lines"]
        assert 0 <= r["empty_lines"] <= r["rejected_lines"]


def test_lines_are_parsed_by_compiled_code(spark, capsys):
    lines = spark.createDataFrame([("a.csv", 1, "1,2,3,pv,1511539200")], "source_file string, line_no long, line string")
    extract.parse_lines(lines).where("reason is null and tsp between 1511539200 and 1512316800").explain("codegen")
    sizes = re.findall(r"maxMethodCodeSize:(-?\d+)", capsys.readouterr().out)
    assert sizes and all(0 < int(size) < 8000 for size in sizes)  # -1: too long to compile; from 8,000 bytes on, Java only interprets it
