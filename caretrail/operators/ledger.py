"""Hashes over landed files, chained per hospital, that show later changes to any row.

SHA-256 reads a file's rows one after another. So Spark brings each file's rows together
in line order, and a small function hashes them as they stream by: no file is ever held
in memory. Files of all hospitals are hashed in parallel.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretrail.sources.feed import landing_hospital

FILE_ORDER = ["hospital", "landed_microseconds", "source_file"]


def joined_values(columns: Sequence[str | Column]) -> Column:
    """Values as one text from which each can be told apart: byte length, colon, value; ``-`` for NULL."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def file_hashes(rows: DataFrame, contents: Mapping[str, Sequence[str | Column]]) -> DataFrame:
    """Per ``source_file``: hospital, first arrival, number of lines and one hash per entry of ``contents``.

    Each entry names the values that its hash covers besides the line number. Rows equal in
    file and line are copies and count once; the order of rows doesn't matter.
    """
    names = list(contents)

    def hash_lines(batches):
        import hashlib

        import pyarrow as pa

        def finished():
            return {"source_file": file, "landed_microseconds": landed, "row_count": count} | {
                name: h.hexdigest() for name, h in zip(names, hashes)
            }

        file = line = landed = None
        count, hashes = 0, []
        for batch in batches:
            done = []
            for row_file, row_line, row_landed, *texts in zip(*(c.to_pylist() for c in batch.columns)):
                if row_file != file:
                    if file is not None:
                        done.append(finished())
                    file, line, landed, count, hashes = row_file, None, row_landed, 0, [hashlib.sha256() for _ in names]
                landed = min(landed, row_landed)
                if count == 0 or row_line != line:
                    line, count = row_line, count + 1
                    for h, text in zip(hashes, texts):
                        h.update(text.encode())
            if done:
                yield pa.RecordBatch.from_pylist(done)
        if file is not None:
            yield pa.RecordBatch.from_pylist([finished()])

    texts = [joined_values(["line_no", *values]).alias(name) for name, values in contents.items()]
    lines = rows.select("source_file", "line_no", F.unix_micros("landed_at").alias("landed"), *texts)
    schema = "source_file string, landed_microseconds bigint, row_count bigint, " + ", ".join(f"{n} string" for n in names)
    hashed = lines.repartition("source_file").sortWithinPartitions("source_file", "line_no").mapInArrow(hash_lines, schema)
    return hashed.withColumn("hospital", landing_hospital())


def seal_files(files: DataFrame, seals: Mapping[str, str], ledger: DataFrame | None = None) -> DataFrame:
    """Add to each file its seals: hashes over the hospital's previous seal and the file's own hash.

    ``seals`` maps the name of each seal to the hash it covers. A hospital's files are
    chained in order of arrival, so a change to one shows in the seals of all later ones.
    With ``ledger``, the files continue the chains that it holds.
    """
    heads = [f"{name}_head" for name in seals]
    if ledger is None:
        files = files.withColumns({h: F.lit(None).cast("string") for h in heads})
    else:
        last = F.struct(*FILE_ORDER[1:])
        files = files.join(ledger.groupBy("hospital").agg(*[F.max_by(s, last).alias(h) for s, h in zip(seals, heads)]), "hospital", "left")
    own = [joined_values(["source_file", "landed_microseconds", covered]).alias(name) for name, covered in seals.items()]
    kept = [c for c in files.columns if c not in heads]
    first, count = len(kept), len(heads)

    def chain(batches):
        import hashlib

        import pyarrow as pa

        hospital, previous = None, None
        for batch in batches:
            columns = [c.to_pylist() for c in batch.columns]
            sealed = []
            for row_hospital, *row in zip(columns[kept.index("hospital")], *columns[first:]):
                if previous is None or row_hospital != hospital:
                    hospital, previous = row_hospital, row[:count]
                previous = [
                    hashlib.sha256((("-" if seal is None else f"{len(seal)}:{seal}") + text).encode()).hexdigest()
                    for seal, text in zip(previous, row[count:])
                ]
                sealed.append(previous)
            arrays = [pa.array(s, pa.string()) for s in zip(*sealed)] if sealed else [pa.array([], pa.string())] * count
            yield pa.RecordBatch.from_arrays([*batch.columns[:first], *arrays], names=[*batch.schema.names[:first], *seals])

    schema = ", ".join([*(f"{c} {files.schema[c].dataType.simpleString()}" for c in kept), *(f"{s} string" for s in seals)])
    ordered = files.select(*kept, *heads, *own).repartition("hospital").sortWithinPartitions(*FILE_ORDER)
    return ordered.mapInArrow(chain, schema)


def differing_files(ledger: DataFrame, found: DataFrame, content: str) -> DataFrame:
    """Files whose ``content`` hash isn't the ledger's: ``altered``, ``missing`` from the table, or never ``sealed``."""
    sealed = ledger.select("source_file", F.col(content).alias("sealed"))
    both = sealed.join(found.select("source_file", F.col(content).alias("found")), "source_file", "full")
    state = F.when(F.col("found").isNull(), "missing").when(F.col("sealed").isNull(), "unsealed").otherwise("altered")
    return both.where(~F.col("sealed").eqNullSafe(F.col("found"))).select("source_file", state.alias("difference"))
