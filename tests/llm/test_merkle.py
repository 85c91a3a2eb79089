"""Manifests and their proofs against a tree built in plain Python."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from caretrail.llm import merkle


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(values) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The top hash, and for every node its siblings' hashes up to the top."""
    proofs, under, level = [[] for _ in nodes], [[i] for i in range(len(nodes))], nodes
    while len(level) > 1:
        runs = [range(i, min(i + 8, len(level))) for i in range(0, len(level), 8)]
        for run in runs:
            for i in run:
                for n in under[i]:
                    proofs[n] += [level[j] for j in run if j != i]
        under = [[n for i in run for n in under[i]] for run in runs]
        level = [sha("".join(level[i] for i in run)) for run in runs]
    return level[0], proofs


def expected(rows: list[tuple]) -> dict[tuple, tuple]:
    groups: dict = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf(row), row))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    tops = {g: tree([r[2] for r in sorted(groups[g], key=lambda r: r[:3])]) for g in order}
    root, above = tree([tops[g][0] for g in order])
    out = {}
    for g, more in zip(order, above):
        for r, proof in zip(sorted(groups[g], key=lambda r: r[:3]), tops[g][1]):
            out.setdefault(r[3], []).append((r[2], tops[g][0], root, "".join(proof + more)))
    return out


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 4100, None: 9, "": 1, "é": 65, "fr": 8}, {f"g{i}": 2 for i in range(10)}])
def test_proofs_equal_a_plain_tree(spark, sizes):
    rng = random.Random(7)
    rows = [(i * 3 + n, g, rng.choice([None, "", "text", "Ünï\ncode"])) for n, g in enumerate(sizes) for i in range(sizes[g])]
    rows += rows[:1] + [(None, "en", "no key")]
    table = spark.createDataFrame(rows, "id long, part string, body string").withColumn("leaf", F.lit(1)).withColumn("tree", F.lit(2))
    got = merkle.manifest(table, "id", "part", ["id", "part", "body"], keep=["part", "body"])
    got = got.select("*", merkle.siblings("path").alias("proof"), merkle.folded("leaf", "path").alias("again"), merkle.folded(F.sha2(F.lit("x"), 256), "path").alias("altered"))
    want = expected(rows)
    found = got.collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r.leaf, r.subroot, r.root, r.proof) in want[(r.id, r.part, r.body)]
        assert r.again == r.root != r.altered


def test_empty_table_has_no_proofs(spark):
    table = spark.createDataFrame([], "id long, part string")
    assert merkle.manifest(table, "id", "part", ["id"]).count() == 0
