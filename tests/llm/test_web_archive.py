"""Archives: an exact round trip, and packages whose directory needs ZIP64."""

from __future__ import annotations

import hashlib
import zipfile

import pyarrow.fs as pafs

from tessera.llm.web_archive import members, read_packages, read_range, write_packages


def test_round_trip(spark, tmp_path):
    big = "<p>größer</p>" * 200
    rows = [(1, "http://a/1", big), (2, "http://a/2", big), (9, None, big), (9, None, big), (3, "http://a/\r\n3", "small"), (4, "http://a/4", "small"), (5, "u", None), (6, "u", ""),
            (7, "u", "x" * 999), (8, "u", "x" * 999), (10, "u", "y" * 1000), (11, "u", "y" * 1000), (12, "u", "long " * 300_000), (None, "u", big)]
    pages = spark.createDataFrame([(*r, "z") for r in rows], "page_id long, url string, html string, size string")
    got = read_packages(write_packages(pages.repartition(3), str(tmp_path))).collect()
    html = lambda t: (t or "").encode()
    assert sorted(str((r.page_id, r.payload_bytes, r.payload_digest)) for r in got) == sorted(str((i, len(html(t)), hashlib.sha1(html(t)).hexdigest())) for i, _, t in rows)
    assert {(r.page_id, r.refers_to) for r in got if r.record_type == "revisit"} == {(1, 9), (2, 9), (10, 11)}
    texts = {i: html(t) for i, _, t in rows}
    assert all(r.payload == texts.get(r.page_id, html(big)) for r in got if r.record_type == "response")
    assert read_packages(write_packages(pages.limit(0), str(tmp_path))).count() == 0


def test_directory_forms(tmp_path, monkeypatch):
    for limit in (zipfile.ZIP64_LIMIT, 50):  # a low limit makes small files use ZIP64 fields
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
        path = tmp_path / f"{limit}.zip"
        with zipfile.ZipFile(path, "w") as z:
            z.writestr("a/ü.txt", b"x" * 200)
            z.writestr("packed", b"y" * 200, zipfile.ZIP_DEFLATED)
            z.writestr("b", b"tail")
            z.comment = b"made for the test"
        with pafs.LocalFileSystem().open_input_file(str(path)) as f:
            found = members(f)
            assert {k: read_range(f, *v) for k, v in found.items()} == {"a/ü.txt": b"x" * 200, "b": b"tail"}
