"""Archives: exact round trips, one gzip member per record, offsets, and damaged files."""

from __future__ import annotations

import gzip
import io
import zlib

import pytest
from pyspark.errors import PythonException

from caretrail.llm import warc

PAGES = "record_id long, target_uri string, payload string, digest string, refers_to long"
LONG = "<p>é\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n</p>" * 60_000


def archived(spark, rows, folder):
    warc.write_archives(spark.createDataFrame(rows, PAGES), f"{folder}/streams", "2024-01-01T00:00:00Z")
    return warc.normalise(spark, f"{folder}/streams", str(folder))


def test_pages_come_back_whole(spark, tmp_path):
    body = "x" * 100
    texts = {7: body, 3: body, 9: body, 1: "short", 2: "short", 4: None, 5: "", 6: LONG, 8: LONG, 10: "y" * 99, 11: "y" * 99}
    rows = [(i, None if i == 2 else f"http://made.up/{i}\r\nX: 1", t, "extra", 0) for i, t in texts.items()]
    rows += [(3, "http://again", body, None, None), (None, None, "no id", None, None), (7, None, "repeated id", None, None)]
    index = archived(spark, rows, tmp_path)
    got = warc.read_records(index).collect()
    assert len(got) == len(rows) == index.count()
    assert sum(r.payload == b"repeated id" for r in got) == 1
    for r in got:
        if r.payload == b"repeated id":
            continue
        number = r.record_id.strip("<>").split(":")[-1]
        text = (texts[int(number)] or "") if number else "no id"
        first = {7: 3, 9: 3, 8: 6}.get(int(number or 0))
        assert r.record_type == ("revisit" if first else "response") and r.refers_to == (f"<urn:page:{first}>" if first else None)
        assert r.payload_bytes == len(text.encode()) and (first or r.payload.decode() == text)
        assert "\n" not in (r.target_uri or "")


def test_every_record_is_a_member_at_its_offset(spark, tmp_path):
    index = archived(spark, [(i, "u", f"text {i}" * 40, None, None) for i in range(50)], tmp_path).collect()
    ends = {}
    for r in sorted(index, key=lambda r: (r.archive, r.offset)):
        with open(r.archive.removeprefix("file://"), "rb") as archive:
            archive.seek(r.offset)
            plain = zlib.decompressobj(wbits=31)
            text = plain.decompress(archive.read(r.length))
        assert plain.eof and not plain.unused_data and text.startswith(b"WARC/1.1\r\n") and text.endswith(b"\r\n\r\n")
        assert r.offset == ends.get(r.archive, 0)  # members follow each other without gaps
        ends[r.archive] = r.offset + r.length


def test_archives_with_members_are_taken_too():
    records = [b"WARC/1.0\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(b), b) for b in (b"", b"\r\n\r\n", b"a" * 3_000_000)]
    for source in (gzip.compress(b"".join(records)), b"".join(map(gzip.compress, records))):
        sink = io.BytesIO()
        places = list(warc.split_members(io.BytesIO(source), sink))
        assert [zlib.decompress(sink.getvalue()[o : o + n], wbits=31) for o, n, _ in places] == records


def test_empty_table(spark, tmp_path):
    assert warc.read_records(archived(spark, [], tmp_path)).count() == 0


def test_cut_archive_is_named(spark, tmp_path):
    # a deliberately damaged archive: its record is shorter than stated
    (tmp_path / "broken.warc.gz").write_bytes(gzip.compress(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nabc"))
    with pytest.raises(PythonException, match="broken.warc.gz can't be read"):
        warc.normalise(spark, str(tmp_path), str(tmp_path / "out"))
